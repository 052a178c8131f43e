SELECT ar_aging_bucket, payer_name, fiscal_year, count(DISTINCT claim_id) AS exception_count,
       sum(variance_amount) AS total_outstanding, @mean(days_outstanding) AS avg_days_outstanding
FROM exceptions GROUP BY 1, 2, 3
