SELECT payer_name,
       @total(CASE ar_aging_bucket WHEN '0-30' THEN variance_amount END) AS days_0_30,
       @total(CASE ar_aging_bucket WHEN '31-60' THEN variance_amount END) AS days_31_60,
       @total(CASE ar_aging_bucket WHEN '61-90' THEN variance_amount END) AS days_61_90,
       @total(CASE ar_aging_bucket WHEN '91-120' THEN variance_amount END) AS days_91_120,
       @total(CASE ar_aging_bucket WHEN '120+' THEN variance_amount END) AS days_over_120,
       sum(variance_amount) AS total_outstanding,
       @percent(days_91_120 + days_over_120, total_outstanding) AS over_90_rate
FROM exceptions GROUP BY payer_name
