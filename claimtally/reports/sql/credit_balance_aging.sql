WITH postings AS (
    SELECT claim_id, payer_id, billed_amount, ifnull(payment_date, @utc_date(eob_ts)) AS day,
           ifnull(paid_amount, 0) + ifnull(denied_amount, 0) + ifnull(adjusted_amount, 0) AS applied
    FROM pairs WHERE eob_id IS NOT NULL AND day <= DATE '2025-06-30'
),
running AS (SELECT *, sum(applied) OVER (PARTITION BY claim_id ORDER BY day) - billed_amount AS credit FROM postings),
unbroken AS (SELECT * FROM running QUALIFY min(credit) OVER (PARTITION BY claim_id ORDER BY day DESC) > 0.01)
SELECT claim_id, payer_id, arg_max(credit, day) AS credit_amount, min(day) AS in_credit_since,
       (DATE '2025-06-30' - in_credit_since)::INT AS days_in_credit, days_in_credit > 60 AS refund_overdue
FROM unbroken GROUP BY claim_id, payer_id
