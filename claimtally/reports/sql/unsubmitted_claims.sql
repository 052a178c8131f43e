SELECT claim_id, provider_npi, payer_id, payer_name, service_date, submission_date, billed_amount, days_outstanding,
       ar_aging_bucket
FROM exceptions WHERE eob_id IS NULL
