WITH periods AS (
    SELECT provider_organization, fiscal_year, fiscal_period, sum(billed_amount) AS billed_total
    FROM claims GROUP BY ALL
)
SELECT p.*, @total(CASE o.fiscal_year WHEN p.fiscal_year THEN o.billed_total END) AS billed_ytd,
       @total(CASE o.fiscal_year WHEN p.fiscal_year - 1 THEN o.billed_total END) AS prior_billed_ytd,
       @percent(billed_ytd - prior_billed_ytd, prior_billed_ytd) AS growth_rate
FROM periods p JOIN periods o
    ON o.provider_organization IS NOT DISTINCT FROM p.provider_organization AND o.fiscal_period <= p.fiscal_period
GROUP BY 1, 2, 3, 4
