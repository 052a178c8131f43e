WITH clock AS (
    SELECT max(_source_ts) FROM (SELECT _source_ts FROM raw_claims UNION ALL SELECT _source_ts FROM raw_eobs)
)
SELECT claim_id, first_seen_ts, first_response_ts,
       CASE WHEN first_response_ts <= first_seen_ts + INTERVAL 720 HOUR THEN 'on_time'
            WHEN first_response_ts IS NOT NULL THEN 'late'
            WHEN (FROM clock) > first_seen_ts + INTERVAL 720 HOUR THEN 'overdue'
            ELSE 'waiting' END AS response_state
FROM (SELECT claim_id, min(_source_ts) AS first_seen_ts FROM claim_versions GROUP BY 1)
LEFT JOIN (SELECT claim_id, min(_source_ts) AS first_response_ts FROM eob_versions GROUP BY 1) USING (claim_id)
