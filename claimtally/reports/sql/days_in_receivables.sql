WITH movements AS (
    SELECT payer_id, service_date AS day, billed_amount AS billed, 0 AS paid, 0 AS denied, 0 AS adjusted FROM claims
    UNION ALL
    SELECT payer_id, ifnull(payment_date, @utc_date(eob_ts)), 0, ifnull(paid_amount, 0), ifnull(denied_amount, 0),
           ifnull(adjusted_amount, 0)
    FROM pairs WHERE eob_id IS NOT NULL
),
quarters AS (
    SELECT month_start, greatest(month_start - INTERVAL 2 MONTH, DATE '2022-07-01')::DATE AS first_day,
           last_day(month_start) AS last_day
    FROM report_months
),
sums AS (
    SELECT payer_id, month_start, ifnull(sum(billed - paid - denied - adjusted) FILTER (day <= last_day), 0) AS closing,
           closing * any_value(last_day - first_day + 1) AS balance_days,
           100 * sum(billed) FILTER (day BETWEEN first_day AND last_day) AS hundredfold_billed,
           sum(paid) FILTER (day BETWEEN first_day AND last_day) AS collected,
           sum(billed - adjusted) FILTER (day BETWEEN first_day AND last_day) AS collectable
    FROM movements, quarters GROUP BY payer_id, month_start
)
SELECT payer_id, month_start, closing AS closing_balance,
       @percent(balance_days, hundredfold_billed) AS days_in_receivables,
       @percent(collected, collectable) AS net_collection_rate
FROM sums
