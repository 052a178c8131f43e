SELECT service_month, lag_months, paid_total,
       sum(paid_total) OVER (PARTITION BY service_month ORDER BY lag_months) AS cumulative_paid, cohort_billed,
       cumulative_paid::DOUBLE / cohort_billed::DOUBLE AS collected_share
FROM (SELECT date_trunc('month', service_date)::DATE AS service_month,
             greatest(date_diff('month', service_date, payment_date), 0)::INT AS lag_months,
             @total(paid_amount) AS paid_total
      FROM pairs WHERE payment_date IS NOT NULL GROUP BY 1, 2)
JOIN (SELECT date_trunc('month', service_date)::DATE AS service_month, sum(billed_amount) AS cohort_billed
      FROM claims GROUP BY 1) USING (service_month)
