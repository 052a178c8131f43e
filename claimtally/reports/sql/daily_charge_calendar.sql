SELECT calendar_date, year(calendar_date)::INT AS calendar_year, month(calendar_date)::INT AS calendar_month,
       d.fiscal_year, d.fiscal_period, fiscal_period_label, (d.fiscal_period + 2) // 3 AS fiscal_quarter,
       strftime(calendar_date, '%B %Y') AS month_name, (dayofweek(calendar_date) + 1)::INT AS day_of_week, is_weekend,
       count(claim_id) AS claim_count, @total(billed_amount) AS billed_total
FROM calendar d LEFT JOIN claims ON service_date = calendar_date GROUP BY ALL
