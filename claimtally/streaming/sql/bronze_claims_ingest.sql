-- Without _ingest_ts, the time of processing.
SELECT * EXCLUDE (_ingest_ts) FROM landed_claims
