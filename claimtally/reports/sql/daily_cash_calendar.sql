SELECT *, sum(paid_total) OVER (ORDER BY calendar_date ROWS 29 PRECEDING) AS paid_last_30_days,
       sum(paid_total) OVER (PARTITION BY fiscal_year ORDER BY calendar_date) AS paid_fiscal_ytd
FROM (SELECT calendar_date, fiscal_year, fiscal_period_label, is_weekend, count(eob_id) AS eob_count,
             @total(paid_amount) AS paid_total
      FROM calendar LEFT JOIN eobs ON payment_date = calendar_date GROUP BY 1, 2, 3, 4)
