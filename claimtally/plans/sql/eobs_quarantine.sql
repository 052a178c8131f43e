SELECT *, concat_ws(',',
    CASE WHEN eob_id IS NULL THEN 'eob_id' END,
    CASE WHEN claim_id IS NULL THEN 'claim_id' END,
    CASE WHEN payment_date IS NOT NULL AND @date(payment_date) IS NULL THEN 'payment_date' END,
    CASE WHEN paid_amount IS NOT NULL AND @amount(paid_amount) IS NULL THEN 'paid_amount' END,
    CASE WHEN denied_amount IS NOT NULL AND @amount(denied_amount) IS NULL THEN 'denied_amount' END,
    CASE WHEN adjusted_amount IS NOT NULL AND @amount(adjusted_amount) IS NULL THEN 'adjusted_amount' END
    ) AS bad_columns, eob_id IS NULL OR claim_id IS NULL AS is_dropped
FROM raw_eobs WHERE bad_columns <> ''
