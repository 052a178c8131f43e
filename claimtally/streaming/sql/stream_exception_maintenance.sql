SELECT claim_id, eob_id, payer_id, billed_amount, paid_amount, denied_amount, variance_amount, adjudication_status,
       ar_aging_bucket
FROM exceptions
