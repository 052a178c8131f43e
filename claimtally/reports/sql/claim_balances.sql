SELECT claim_id, payer_id, provider_npi, service_date, billed_amount, eob_count, paid_total, denied_total,
       adjusted_total, variance_amount, balance, balance_state
FROM balances
