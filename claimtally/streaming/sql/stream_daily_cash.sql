SELECT payer_id, payment_date, count(*) AS eob_count, @total(paid_amount) AS paid_total,
       @total(denied_amount) AS denied_total, @total(adjusted_amount) AS adjusted_total
FROM eobs GROUP BY payer_id, payment_date
