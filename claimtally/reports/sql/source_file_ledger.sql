WITH records AS (
    SELECT 'claims' AS feed, _source_file, _ingest_ts, ok, claim_id IS NULL AS keyless FROM claim_records
    UNION ALL SELECT 'eob', _source_file, _ingest_ts, ok, NOT ok FROM eob_records
),
kept AS (
    SELECT 'claims' AS feed, _source_file, count(*) AS n FROM claims GROUP BY 2
    UNION ALL SELECT 'eob', _source_file, count(*) FROM eobs GROUP BY 2
)
SELECT feed, _source_file, count(*) AS received_count, count(*) FILTER (keyless) AS keyless_count,
       count(*) FILTER (NOT keyless AND NOT ok) AS dropped_count,
       count(*) FILTER (ok) - ifnull(n, 0) AS superseded_count, ifnull(n, 0) AS current_count,
       max(_ingest_ts) AS last_ingest_ts
FROM records LEFT JOIN kept USING (feed, _source_file) GROUP BY feed, _source_file, n
