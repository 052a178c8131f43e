SELECT service_date, fiscal_year, fiscal_period, payer_name, claim_type, count(DISTINCT claim_id) AS claim_count,
       sum(billed_amount) AS total_billed, sum(paid_amount) AS total_paid, sum(variance_amount) AS total_variance,
       @percent(total_variance, total_billed) AS variance_rate
FROM pairs GROUP BY 1, 2, 3, 4, 5
