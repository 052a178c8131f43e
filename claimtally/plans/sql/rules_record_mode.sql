SELECT feed, rule_name, passed_count, kept_count - passed_count AS failed_count, kept_count
FROM (
    SELECT 'claims' AS feed, count(*) AS kept_count,
           unnest(['claim_id_not_null', 'service_date_not_null', 'billed_amount_positive']) AS rule_name,
           unnest([count(claim_id), count(service_date), count(*) FILTER (billed_amount > 0)]) AS passed_count
    FROM claim_records WHERE claim_id IS NOT NULL
    UNION ALL
    SELECT 'eob', count(*), unnest(['eob_id_not_null', 'claim_id_not_null']), unnest([count(eob_id), count(claim_id)])
    FROM eob_versions
)
