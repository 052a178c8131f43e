WITH movements AS (
    SELECT payer_id, service_date AS posted, billed_amount AS billed, 0 AS paid, 0 AS denied, 0 AS adjusted FROM claims
    UNION ALL
    SELECT payer_id, ifnull(payment_date, @utc_date(eob_ts)), 0, ifnull(paid_amount, 0), ifnull(denied_amount, 0),
           ifnull(adjusted_amount, 0)
    FROM pairs WHERE eob_id IS NOT NULL
),
monthly AS (
    SELECT payer_id, date_trunc('month', posted)::DATE AS posted, sum(billed) AS billed, sum(paid) AS paid,
           sum(denied) AS denied, sum(adjusted) AS adjusted
    FROM movements GROUP BY 1, 2
)
SELECT payer_id, month_start,
       @total(CASE WHEN posted < month_start THEN billed - paid - denied - adjusted END) AS opening_balance,
       @total(CASE posted WHEN month_start THEN billed END) AS billed_total,
       @total(CASE posted WHEN month_start THEN paid END) AS paid_total,
       @total(CASE posted WHEN month_start THEN denied END) AS denied_total,
       @total(CASE posted WHEN month_start THEN adjusted END) AS adjusted_total,
       @total(CASE WHEN posted <= month_start THEN billed - paid - denied - adjusted END) AS closing_balance
FROM (SELECT *, unnest((SELECT list(month_start) FROM report_months)) AS month_start FROM monthly)
GROUP BY 1, 2
