WITH waits AS (
    SELECT payer_id, (first_paid <= DATE '2025-06-30') IS TRUE AS is_paid,
           (if(is_paid, first_paid, DATE '2025-06-30') - submission_date)::INT AS days_waited
    FROM balances WHERE days_waited >= 0
),
days AS (
    SELECT payer_id, days_waited,
           (sum(count(*)) OVER (PARTITION BY payer_id ORDER BY days_waited DESC))::BIGINT AS waiting_count,
           count(*) FILTER (is_paid) AS paid_count
    FROM waits GROUP BY payer_id, days_waited
)
SELECT *, product(1 - paid_count / waiting_count) OVER (PARTITION BY payer_id ORDER BY days_waited) AS unpaid_share
FROM days WHERE paid_count > 0
