SELECT CASE grouping(provider_organization, provider_npi)
           WHEN 0 THEN 'npi' WHEN 1 THEN 'organization' ELSE 'total' END AS row_level,
       provider_organization, provider_npi, count(DISTINCT claim_id) AS open_claim_count,
       sum(billed_amount) AS gross_ar, sum(variance_amount) AS net_ar,
       @percent(gross_ar - net_ar, gross_ar) AS collection_rate, @mean(days_outstanding) AS avg_days_outstanding
FROM exceptions GROUP BY ROLLUP (provider_organization, provider_npi) HAVING count(*) > 0
