WITH views(metric_view, source, dimensions, measures) AS (VALUES
    ('claim_payment_variance', 'pairs',
     ['provider_organization', 'payer_name', 'claim_type', 'service_date', 'fiscal_year', 'fiscal_period',
      'adjudication_status'],
     ['claim_count', 'total_billed', 'total_paid', 'total_denied', 'total_variance', 'variance_rate',
      'unreconciled_count']),
    ('denial_rate_by_payer', 'exceptions',
     ['payer_name', 'denial_reason_code', 'denial_reason_desc', 'claim_type', 'fiscal_year', 'fiscal_period'],
     ['denied_claim_count', 'total_claim_count', 'denial_rate', 'total_denied_amount']),
    ('recon_exception_aging', 'exceptions',
     ['ar_aging_bucket', 'payer_name', 'provider_organization', 'adjudication_status', 'fiscal_year', 'fiscal_period'],
     ['exception_count', 'total_outstanding', 'avg_days_outstanding', 'max_days_outstanding']),
    ('ar_aging_by_provider', 'exceptions',
     ['provider_organization', 'provider_npi', 'ar_aging_bucket', 'payer_name', 'claim_type', 'fiscal_year'],
     ['open_claim_count', 'gross_ar', 'net_ar', 'collection_rate', 'avg_days_outstanding'])
),
requests AS (
    SELECT * FROM metric_requests JOIN views USING (metric_view)
    WHERE list_has_all(dimensions, dimension_names) AND list_count(dimension_names) = len(dimension_names)
      AND list_has_all(measures, measure_names) AND list_count(measure_names) = len(measure_names)
      AND (filter_dimension IS NULL OR list_contains(dimensions, filter_dimension))
),
source_rows AS (
    SELECT *, MAP {
        'provider_organization': provider_organization, 'provider_npi': provider_npi, 'payer_name': payer_name,
        'claim_type': claim_type, 'service_date': service_date::VARCHAR, 'fiscal_year': fiscal_year::VARCHAR,
        'fiscal_period': fiscal_period::VARCHAR, 'adjudication_status': adjudication_status,
        'denial_reason_code': denial_reason_code, 'denial_reason_desc': denial_reason_desc,
        'ar_aging_bucket': ar_aging_bucket} AS as_text
    FROM (SELECT 'pairs' AS source, * FROM pairs UNION ALL BY NAME SELECT 'exceptions' AS source, * FROM exceptions)
),
matched AS (
    SELECT request_id, [as_text[name] FOR name IN dimension_names] AS group_values, source_rows.*
    FROM requests JOIN source_rows USING (source)
    WHERE filter_dimension IS NULL OR as_text[filter_dimension] = filter_value
    UNION ALL BY NAME
    SELECT request_id, dimension_names AS group_values FROM requests WHERE len(dimension_names) = 0
),
figures AS (
    SELECT request_id, group_values, count(DISTINCT claim_id) AS claims, sum(billed_amount) AS billed,
           sum(paid_amount) AS paid, sum(denied_amount) AS denied, sum(variance_amount) AS net,
           count(DISTINCT claim_id) FILTER (adjudication_status IN ('pending', 'partial')) AS undecided,
           count(DISTINCT claim_id) FILTER (adjudication_status = 'denied') AS refused,
           @mean(days_outstanding)::DECIMAL(38, 2) AS mean_age, max(days_outstanding) AS max_age
    FROM matched GROUP BY 1, 2
)
SELECT request_id, ifnull(array_to_string([ifnull(v, '(null)') FOR v IN group_values], '|'), '') AS group_label,
       measure_name,
       CASE WHEN measure_name IN ('total_billed', 'gross_ar') THEN billed
            WHEN measure_name IN ('total_denied', 'total_denied_amount') THEN denied
            WHEN measure_name IN ('total_variance', 'total_outstanding', 'net_ar') THEN net
            WHEN measure_name = 'total_paid' THEN paid
            WHEN measure_name = 'unreconciled_count' THEN undecided
            WHEN measure_name = 'denied_claim_count' THEN refused
            WHEN measure_name = 'variance_rate' THEN @percent(net, billed)
            WHEN measure_name = 'denial_rate' THEN @percent(refused, claims)
            WHEN measure_name = 'collection_rate' THEN @percent(billed - net, billed)
            WHEN measure_name = 'avg_days_outstanding' THEN mean_age
            WHEN measure_name = 'max_days_outstanding' THEN max_age
            ELSE claims END AS measure_value
FROM figures JOIN (SELECT request_id, unnest(list_distinct(measure_names)) AS measure_name FROM requests)
    USING (request_id)
