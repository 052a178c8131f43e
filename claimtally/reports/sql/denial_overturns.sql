WITH first_denials AS (
    SELECT claim_id, denial_reason_code, _source_ts AS denied_ts FROM eob_versions WHERE adjudication_status = 'denied'
    QUALIFY 1 = row_number() OVER (PARTITION BY claim_id ORDER BY _source_ts, denial_reason_code NULLS LAST)
),
outcomes AS (
    SELECT *, (SELECT min(_source_ts) FROM eob_versions v
               WHERE v.claim_id = d.claim_id AND _source_ts > denied_ts
                 AND adjudication_status = 'paid' AND paid_amount > 0) AS paid_ts
    FROM first_denials d
)
SELECT denial_reason_code, count(*) AS denied_claims, count(paid_ts) AS overturned_claims,
       count(paid_ts) / count(*) AS overturn_share,
       avg(@utc_date(paid_ts) - @utc_date(denied_ts)) AS avg_days_to_overturn
FROM outcomes GROUP BY 1
