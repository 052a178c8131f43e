WITH postings AS (
    SELECT *, ifnull(payment_date, @utc_date(eob_ts)) - month_end AS days_after
    FROM (SELECT *, unnest((SELECT list(last_day(month_start)) FROM report_months
                            WHERE month_start < DATE '2024-07-01' OR month_start = DATE '2025-06-01')) AS month_end
          FROM pairs)
    WHERE service_date <= month_end
),
standing AS (
    SELECT payer_id, month_end = DATE '2025-06-30' AS is_closing, month_end - service_date AS age,
           billed_amount - ifnull(sum(list_sum([0, paid_amount, denied_amount, adjusted_amount]))
                                  FILTER (days_after <= 0), 0) AS balance,
           ifnull(sum(paid_amount) FILTER (days_after BETWEEN 1 AND 365), 0) AS later_cash
    FROM postings GROUP BY month_end, claim_id, payer_id, service_date, billed_amount
)
SELECT payer_id, @bucket(age) AS ar_aging_bucket, count(*) FILTER (is_closing) AS open_claim_count,
       sum(balance) FILTER (is_closing) AS open_balance,
       ifnull(sum(balance) FILTER (NOT is_closing), 0) AS history_balance,
       ifnull(sum(least(greatest(later_cash, 0), balance)) FILTER (NOT is_closing), 0) AS history_recovered,
       (history_balance - history_recovered)::DOUBLE / nullif(history_balance, 0) AS loss_share,
       open_balance * loss_share AS allowance
FROM standing WHERE balance > 0.01 GROUP BY 1, 2 HAVING open_claim_count > 0
