WITH standing AS (
    SELECT month_end, month_end - service_date AS age,
           billed_amount - ifnull(sum(list_sum([0, paid_amount, denied_amount, adjusted_amount]))
                                  FILTER (ifnull(payment_date, @utc_date(eob_ts)) <= month_end), 0) AS balance
    FROM (SELECT *, unnest((SELECT list(last_day(month_start)) FROM report_months)) AS month_end FROM pairs)
    WHERE service_date <= month_end
    GROUP BY month_end, claim_id, service_date, billed_amount
)
SELECT month_end, @bucket(age) AS ar_aging_bucket, count(*) AS open_claim_count,
       sum(greatest(balance, 0)) AS debit_balance, sum(least(balance, 0)) AS credit_balance
FROM standing WHERE abs(balance) > 0.01 GROUP BY 1, 2
