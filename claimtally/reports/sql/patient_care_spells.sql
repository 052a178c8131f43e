WITH gaps AS (
    SELECT *, service_date - lag(service_date) OVER (PARTITION BY patient_id ORDER BY service_date) AS gap
    FROM balances WHERE patient_id IS NOT NULL
),
numbered AS (
    SELECT *, (1 + count(*) FILTER (gap > 30) OVER (PARTITION BY patient_id ORDER BY service_date))::INT AS spell_no
    FROM gaps
)
SELECT patient_id, spell_no, min(service_date) AS first_service_date, max(service_date) AS last_service_date,
       count(*) AS claim_count, @total(billed_amount) AS billed_total, @total(paid_total) AS paid_total,
       @total(balance) AS balance
FROM numbered GROUP BY 1, 2
