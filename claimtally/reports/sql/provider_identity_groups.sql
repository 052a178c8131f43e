WITH RECURSIVE billed_as AS (SELECT DISTINCT provider_npi, provider_organization FROM claims WHERE provider_npi <> ''),
anchored AS (
    SELECT provider_npi, min(provider_npi) OVER (PARTITION BY provider_organization) AS anchor
    FROM billed_as WHERE provider_organization <> ''
),
links(here, there) AS (SELECT provider_npi, anchor FROM anchored UNION SELECT anchor, provider_npi FROM anchored),
reach(provider_npi, reached) AS (
    SELECT provider_npi, provider_npi FROM billed_as
    UNION SELECT there, reached FROM reach JOIN links ON here = provider_npi WHERE reached < there
)
SELECT provider_npi, group_npi, count(*) OVER members AS group_size,
       ifnull(sum(net_ar) OVER members, 0) AS group_net_ar
FROM (SELECT provider_npi, min(reached) AS group_npi FROM reach GROUP BY 1)
LEFT JOIN (SELECT provider_npi, sum(variance_amount) AS net_ar FROM exceptions GROUP BY 1) USING (provider_npi)
WINDOW members AS (PARTITION BY group_npi)
