SELECT payer_id,
       (row_number() OVER (PARTITION BY payer_id ORDER BY outstanding DESC, days_outstanding DESC, claim_id))::INT
           AS work_rank,
       claim_id, outstanding, days_outstanding, exception_rows
FROM (SELECT claim_id, payer_id, days_outstanding, sum(variance_amount) AS outstanding, count(*) AS exception_rows
      FROM exceptions GROUP BY ALL)
WHERE outstanding > 0 QUALIFY work_rank <= 25
