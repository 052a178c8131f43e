SELECT payer_name, fiscal_year, fiscal_period, claim_type,
       count(DISTINCT claim_id) FILTER (adjudication_status = 'denied') AS denied_claim_count,
       count(DISTINCT claim_id) AS total_claim_count,
       @percent(denied_claim_count, total_claim_count)::DOUBLE AS denial_rate, sum(denied_amount) AS total_denied_amount
FROM exceptions GROUP BY 1, 2, 3, 4
