SELECT 'bronze_claims' AS table_name, count(*) AS row_count, count(DISTINCT claim_id) AS claim_count,
       NULL::DECIMAL(38, 2) AS amount_total
FROM any_claim_records WHERE scope = 'all'
UNION ALL SELECT 'bronze_eobs', count(*), count(DISTINCT claim_id), NULL FROM any_eob_records WHERE scope = 'all'
UNION ALL SELECT unnest(['silver_claims', 'gold_claims']), count(*), count(DISTINCT claim_id), sum(billed_amount)
FROM any_claims WHERE scope = 'all'
UNION ALL SELECT 'silver_eobs', count(*), count(DISTINCT claim_id), sum(paid_amount) FROM any_eobs WHERE scope = 'all'
UNION ALL SELECT 'gold_eobs', count(*), count(DISTINCT claim_id), sum(variance_amount)
FROM any_pairs WHERE scope = 'all' AND eob_id IS NOT NULL
UNION ALL SELECT 'gold_exceptions', count(*), count(DISTINCT claim_id), sum(variance_amount)
FROM any_exceptions WHERE scope = 'all'
UNION ALL SELECT 'gold_calendar', count(*), NULL, NULL FROM calendar
