WITH variance AS (
    SELECT count(DISTINCT claim_id) AS claims, sum(billed_amount) AS billed, sum(paid_amount) AS paid,
           sum(denied_amount) AS denied, sum(variance_amount) AS net,
           count(DISTINCT claim_id) FILTER (adjudication_status IN ('pending', 'partial')) AS undecided
    FROM pairs
),
follow_up AS (
    SELECT count(DISTINCT claim_id) AS claims, sum(billed_amount) AS billed, sum(denied_amount) AS denied,
           sum(variance_amount) AS net, count(DISTINCT claim_id) FILTER (adjudication_status = 'denied') AS refused,
           @mean(days_outstanding)::DECIMAL(38, 2) AS mean_age, max(days_outstanding) AS max_age
    FROM exceptions
)
SELECT metric_view, unnest(map_keys(measures)) AS measure_name, unnest(map_values(measures)) AS measure_value
FROM (
    SELECT 'claim_payment_variance' AS metric_view, MAP {
        'claim_count': claims, 'total_billed': billed, 'total_paid': paid, 'total_denied': denied,
        'total_variance': net, 'variance_rate': @percent(net, billed), 'unreconciled_count': undecided} AS measures
    FROM variance
    UNION ALL SELECT 'denial_rate_by_payer', MAP {
        'denied_claim_count': refused, 'total_claim_count': claims, 'denial_rate': @percent(refused, claims),
        'total_denied_amount': denied}
    FROM follow_up
    UNION ALL SELECT 'recon_exception_aging', MAP {
        'exception_count': claims, 'total_outstanding': net, 'avg_days_outstanding': mean_age,
        'max_days_outstanding': max_age}
    FROM follow_up
    UNION ALL SELECT 'ar_aging_by_provider', MAP {
        'open_claim_count': claims, 'gross_ar': billed, 'net_ar': net,
        'collection_rate': @percent(billed - net, billed), 'avg_days_outstanding': mean_age}
    FROM follow_up
)
