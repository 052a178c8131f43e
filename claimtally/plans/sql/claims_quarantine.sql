SELECT *, concat_ws(',',
    CASE WHEN claim_id IS NULL THEN 'claim_id_not_null' END,
    CASE WHEN @date(service_date) IS NULL THEN 'service_date_not_null' END,
    CASE WHEN (@amount(billed_amount) > 0) IS NOT TRUE THEN 'billed_amount_positive' END) AS broken_rules
FROM raw_claims WHERE broken_rules <> ''
