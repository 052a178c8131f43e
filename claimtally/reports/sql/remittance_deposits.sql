WITH lines AS (
    SELECT *, claim_id NOT IN (SELECT claim_id FROM claims) AS is_orphan,
           CASE WHEN paid_amount < 0 THEN -paid_amount END AS taken_back,
           CASE WHEN claim_id NOT IN (SELECT claim_id FROM claims) THEN paid_amount END AS unapplied
    FROM eobs
)
SELECT payer_id, eob_id, max(payment_date) AS last_payment_date, count(*) AS line_count,
       count(*) FILTER (is_orphan) AS orphan_count, @total(taken_back) AS taken_back_total,
       @total(paid_amount) AS deposit_amount, @total(unapplied) AS unapplied_amount
FROM lines GROUP BY 1, 2
