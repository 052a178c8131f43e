SELECT claim_id, payer_id, payment_date, paid_amount, count(*) AS payment_count, min(eob_id) AS first_eob_id,
       sum(paid_amount) - paid_amount AS excess_amount
FROM eobs WHERE paid_amount > 0 AND payment_date IS NOT NULL GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
