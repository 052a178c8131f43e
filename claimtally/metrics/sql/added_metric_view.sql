SELECT payer_name, date_trunc('month', payment_date)::DATE AS payment_month, count(*) AS remittance_count,
       @total(paid_amount) AS total_paid, @total(denied_amount) AS total_denied,
       @total(adjusted_amount) AS total_adjusted, total_paid + total_denied + total_adjusted AS total_settled,
       @percent(total_paid, total_settled) AS yield_rate
FROM pairs WHERE eob_id IS NOT NULL GROUP BY 1, 2
