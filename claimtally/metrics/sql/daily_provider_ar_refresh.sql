SELECT provider_organization, ar_aging_bucket, fiscal_year, count(DISTINCT claim_id) AS open_claim_count,
       sum(billed_amount) AS gross_ar, sum(variance_amount) AS net_ar,
       @percent(gross_ar - net_ar, gross_ar) AS collection_rate
FROM exceptions GROUP BY 1, 2, 3
