WITH versions AS (
    SELECT 'claims' AS feed, claim_id, NULL AS eob_id, _ingest_ts, _source_ts FROM claim_versions
    UNION SELECT 'eob', claim_id, eob_id, _ingest_ts, _source_ts FROM eob_versions
)
SELECT late.*, max(newer._source_ts) AS newer_source_ts
FROM versions late JOIN versions newer
    ON late.feed = newer.feed AND late.claim_id = newer.claim_id AND late.eob_id IS NOT DISTINCT FROM newer.eob_id
   AND newer._ingest_ts < late._ingest_ts AND newer._source_ts > late._source_ts
GROUP BY ALL
