SELECT eobs.*, billed_amount, provider_npi, provider_organization, payer_name, claim_type, service_date, fiscal_year,
       fiscal_period, variance_amount
FROM eobs JOIN pairs USING (claim_id, eob_id)
