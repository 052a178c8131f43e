SELECT claim_id, first_value(claim_id) OVER (visit ORDER BY submission_date NULLS LAST, claim_id) AS original_claim_id,
       count(*) OVER visit AS group_size, billed_amount, paid_total
FROM balances WHERE patient_id IS NOT NULL AND provider_npi IS NOT NULL AND procedure_code IS NOT NULL
WINDOW visit AS (PARTITION BY patient_id, provider_npi, service_date, procedure_code)
QUALIFY group_size > 1
