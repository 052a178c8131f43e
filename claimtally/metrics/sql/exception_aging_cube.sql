SELECT grouping(ar_aging_bucket, payer_name, adjudication_status)::INT AS rolled_up,
       ar_aging_bucket, payer_name, adjudication_status, count(DISTINCT claim_id) AS exception_count,
       sum(variance_amount) AS total_outstanding, @mean(days_outstanding) AS avg_days_outstanding,
       max(days_outstanding) AS max_days_outstanding
FROM exceptions GROUP BY CUBE (ar_aging_bucket, payer_name, adjudication_status) HAVING count(*) > 0
