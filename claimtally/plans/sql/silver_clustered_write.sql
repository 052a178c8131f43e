SELECT 'silver_claims' AS table_name, date_trunc('month', service_date)::DATE AS month_start, count(*) AS row_count,
       count(DISTINCT claim_id) AS claim_count, sum(billed_amount) AS amount_total
FROM claims GROUP BY 2
UNION ALL
SELECT 'silver_eobs', date_trunc('month', payment_date)::DATE, count(*), count(DISTINCT claim_id), sum(paid_amount)
FROM eobs GROUP BY 2
