SELECT payer_name, provider_organization, count(DISTINCT claim_id) AS claim_count, sum(billed_amount) AS total_billed,
       sum(paid_amount) AS total_paid, sum(denied_amount) AS total_denied, sum(variance_amount) AS total_variance,
       @percent(total_variance, total_billed) AS variance_rate,
       count(DISTINCT claim_id) FILTER (adjudication_status IN ('pending', 'partial')) AS unreconciled_count
FROM pairs GROUP BY 1, 2
