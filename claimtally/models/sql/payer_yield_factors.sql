WITH RECURSIVE fit AS (
    SELECT 0 AS sweep, payer_id, procedure_code, count(*) AS n, sum(billed_amount)::DOUBLE AS billed,
           sum(least(greatest(paid_total, 0), billed_amount))::DOUBLE AS cash,
           1::DOUBLE AS payer_factor, 1::DOUBLE AS procedure_factor
    FROM balances WHERE balance_state = 'settled' AND payer_id IS NOT NULL AND procedure_code IS NOT NULL
    GROUP BY payer_id, procedure_code
    UNION ALL
    SELECT * REPLACE (
        sweep + 1 AS sweep,
        ifnull(sum(cash) OVER (PARTITION BY procedure_code)
               / nullif(sum(billed * payer_factor) OVER (PARTITION BY procedure_code), 0), 0) AS procedure_factor)
    FROM (
        SELECT * REPLACE (
            ifnull(sum(cash) OVER (PARTITION BY payer_id)
                   / nullif(sum(billed * procedure_factor) OVER (PARTITION BY payer_id), 0), 0) AS payer_factor)
        FROM fit WHERE sweep < 20
    )
)
SELECT 'payer' AS factor_kind, payer_id AS factor_code, sum(n)::BIGINT AS claim_count, min(payer_factor) AS factor
FROM fit WHERE sweep = 20 GROUP BY payer_id
UNION ALL
SELECT 'procedure', procedure_code, sum(n)::BIGINT, min(procedure_factor)
FROM fit WHERE sweep = 20 GROUP BY procedure_code
