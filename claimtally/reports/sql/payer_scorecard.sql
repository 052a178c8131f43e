SELECT payer_id, count(*) AS claim_count, count(*) FILTER (eob_count > 0) AS answered_count,
       count(*) FILTER (denials > 0) / nullif(answered_count, 0) AS denied_share,
       count(*) FILTER (eob_count = 1 AND payments = 1) / nullif(answered_count, 0) AS first_pass_share,
       list(days_to_pay ORDER BY days_to_pay NULLS LAST)[(count(days_to_pay) * 50 + 99) // 100] AS median_days,
       list(days_to_pay ORDER BY days_to_pay NULLS LAST)[(count(days_to_pay) * 90 + 99) // 100] AS p90_days
FROM balances GROUP BY payer_id
