WITH incoming AS (
    SELECT claim_id, eob_id, count(*) AS incoming_count, max(_source_ts) AS newest FROM landed_eobs GROUP BY ALL
),
sides AS (
    SELECT *, to_json((payer_id, payment_date, paid_amount::VARCHAR, denied_amount::VARCHAR, adjusted_amount::VARCHAR,
                       adjudication_status, denial_reason_code, denial_reason_desc)) AS content
    FROM any_eobs
)
SELECT claim_id, eob_id,
       CASE WHEN b.scope IS NULL THEN 'inserted' WHEN newest < b._source_ts THEN 'stale'
            WHEN a.content = b.content THEN 'unchanged' ELSE 'updated' END AS outcome,
       incoming_count, b.adjudication_status AS status_before, a.adjudication_status AS status_after,
       ifnull(a.paid_amount, 0)::DECIMAL(19, 2) - ifnull(b.paid_amount, 0) AS paid_delta
FROM incoming
JOIN (FROM sides WHERE scope = 'all') a USING (claim_id, eob_id)
LEFT JOIN (FROM sides WHERE scope = 'raw') b USING (claim_id, eob_id)
