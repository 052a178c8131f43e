WITH fields AS (
    SELECT 'claims' AS feed, _source_ts, field_name, text
    FROM raw_claims UNPIVOT INCLUDE NULLS (text FOR field_name IN (COLUMNS('^[a-z]')))
    UNION ALL
    SELECT 'eob', _source_ts, field_name, text
    FROM raw_eobs UNPIVOT INCLUDE NULLS (text FOR field_name IN (COLUMNS('^[a-z]')))
)
SELECT feed, date_trunc('month', @utc_date(_source_ts))::DATE AS month_start, field_name, count(*) AS record_count,
       count(*) - count(text) AS missing_count, count(*) FILTER (text = '') AS empty_count,
       count(*) FILTER (text != trim(text, ' ')) AS padded_count,
       count(text) FILTER (ends_with(field_name, '_date') AND @date(text) IS NULL
                           OR ends_with(field_name, '_amount') AND @amount(text) IS NULL) AS unreadable_count
FROM fields GROUP BY ALL
