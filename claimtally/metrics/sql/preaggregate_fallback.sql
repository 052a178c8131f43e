SELECT payer_name, count(DISTINCT claim_id) AS exception_count, sum(variance_amount) AS total_outstanding,
       @mean(days_outstanding) AS avg_days_outstanding, max(days_outstanding) AS max_days_outstanding
FROM exceptions WHERE adjudication_status IN ('pending', 'partial') GROUP BY 1
