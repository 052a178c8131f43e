WITH procedures AS (
    SELECT payer_id, fiscal_year, procedure_code, count(*) AS n, sum(billed_amount) AS billed FROM claims GROUP BY ALL
),
years AS (SELECT payer_id, fiscal_year, count(*) AS n, @total(billed_amount) AS billed FROM claims GROUP BY ALL),
repriced AS (
    SELECT late.payer_id, late.fiscal_year, late.billed - @percent(late.n * early.billed, early.n * 100) AS dearer
    FROM procedures late JOIN procedures early
      ON late.payer_id IS NOT DISTINCT FROM early.payer_id AND late.fiscal_year = early.fiscal_year + 1
     AND late.procedure_code IS NOT DISTINCT FROM early.procedure_code
),
prices AS (SELECT payer_id, fiscal_year, @total(dearer) AS effect FROM repriced GROUP BY ALL),
compared AS (
    SELECT late.payer_id, late.fiscal_year, early.n AS prior_claim_count, late.n AS claim_count,
           early.billed AS prior_billed_total, late.billed AS billed_total, ifnull(prices.effect, 0) AS price_effect,
           late.n - early.n AS added
    FROM years late
    JOIN years early ON late.payer_id IS NOT DISTINCT FROM early.payer_id AND late.fiscal_year = early.fiscal_year + 1
    LEFT JOIN prices ON late.payer_id IS NOT DISTINCT FROM prices.payer_id AND late.fiscal_year = prices.fiscal_year
)
SELECT * EXCLUDE (added), @percent(added * prior_billed_total, prior_claim_count * 100) AS volume_effect,
       billed_total - prior_billed_total - price_effect - volume_effect AS mix_effect
FROM compared
