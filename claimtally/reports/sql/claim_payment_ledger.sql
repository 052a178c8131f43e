SELECT claim_id, eob_id, row_number() OVER ledger AS entry_no, payment_date, applied_amount,
       billed_amount - sum(applied_amount) OVER ledger AS running_balance,
       (payment_date - lag(payment_date) OVER ledger)::INT AS days_since_previous
FROM (SELECT *, list_sum([0, paid_amount, denied_amount, adjusted_amount])::DECIMAL(20, 2) AS applied_amount
      FROM pairs WHERE eob_id IS NOT NULL)
WINDOW ledger AS (PARTITION BY claim_id ORDER BY payment_date NULLS LAST, eob_id)
