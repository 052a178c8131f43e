WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY claim_id, paid_amount ORDER BY payment_date NULLS LAST, eob_id) AS nth
    FROM eobs
)
SELECT r.claim_id, r.eob_id, r.paid_amount, p.eob_id AS matched_eob_id,
       (r.payment_date - p.payment_date)::INT AS days_to_reversal
FROM numbered r LEFT JOIN numbered p ON p.claim_id = r.claim_id AND p.paid_amount = -r.paid_amount AND p.nth = r.nth
WHERE r.paid_amount < 0
