WITH monthly AS (
    SELECT payer_id, date_trunc('month', payment_date)::DATE AS month_start, count(*) AS eob_count,
           count(*) FILTER (adjudication_status = 'denied') AS denied_count
    FROM eobs WHERE payment_date IS NOT NULL GROUP BY 1, 2
)
SELECT m.*, m.denied_count / m.eob_count AS denied_share, sum(b.denied_count) / sum(b.eob_count) AS baseline_share,
       (m.denied_count >= 5 AND 2 * m.denied_count * sum(b.eob_count) > 3 * sum(b.denied_count) * m.eob_count)
           IS TRUE AS is_spike
FROM monthly m LEFT JOIN monthly b ON b.payer_id IS NOT DISTINCT FROM m.payer_id
    AND b.month_start < m.month_start AND b.month_start >= m.month_start - INTERVAL 6 MONTH
GROUP BY 1, 2, 3, 4
