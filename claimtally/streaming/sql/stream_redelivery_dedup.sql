SELECT DISTINCT * EXCLUDE (_ingest_ts, _source_ts, _source_file)
FROM raw_eobs WHERE claim_id IS NOT NULL AND eob_id IS NOT NULL
