SELECT claim_id, eob_id, payer_id, payment_date, paid_amount, adjudication_status,
       CASE WHEN claim_id IN (SELECT claim_id FROM raw_claims) THEN 'claim_dropped'
            ELSE 'claim_unknown' END AS orphan_reason
FROM eobs ANTI JOIN claims USING (claim_id)
