SELECT payer_id AS billed_payer_id, remitting_payer_id, count(*) AS eob_count, count(DISTINCT claim_id) AS claim_count,
       @total(paid_amount) AS paid_total
FROM pairs WHERE payer_id <> remitting_payer_id GROUP BY 1, 2
