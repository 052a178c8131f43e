WITH sides AS (SELECT * EXCLUDE (_ingest_ts, _source_file, fiscal_year, fiscal_period) FROM any_claims),
earlier AS (SELECT * EXCLUDE (scope) FROM sides WHERE scope = 'raw'),
later AS (SELECT * EXCLUDE (scope) FROM sides WHERE scope = 'all')
SELECT CASE WHEN claim_id IN (SELECT claim_id FROM earlier) THEN 'update_postimage' ELSE 'insert' END AS change_type, *
FROM (FROM later EXCEPT FROM earlier)
UNION ALL SELECT 'update_preimage', * FROM (FROM earlier EXCEPT FROM later)
