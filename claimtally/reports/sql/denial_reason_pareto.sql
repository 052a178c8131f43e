SELECT *, (row_number() OVER ranked)::INT AS reason_rank,
       (sum(denied_total) OVER ranked)::DOUBLE / (sum(denied_total) OVER (PARTITION BY payer_name))::DOUBLE
           AS cumulative_share
FROM (SELECT payer_name, denial_reason_code, sum(denied_amount) AS denied_total
      FROM exceptions WHERE denied_amount > 0 GROUP BY ALL)
WINDOW ranked AS (PARTITION BY payer_name ORDER BY denied_total DESC, denial_reason_code NULLS LAST)
