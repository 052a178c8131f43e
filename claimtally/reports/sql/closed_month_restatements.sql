WITH versions AS (
    SELECT 'claims' AS feed, [claim_id] AS record, service_date AS day, billed_amount AS amount, _ingest_ts,
           row_number() OVER (ORDER BY _source_ts DESC, patient_id DESC, provider_npi DESC, provider_organization DESC,
                                       payer_id DESC, payer_name DESC, claim_type DESC, service_date DESC,
                                       submission_date DESC, billed_amount DESC) AS precedence
    FROM claim_versions
    UNION ALL
    SELECT 'eob', [claim_id, eob_id], payment_date, paid_amount, _ingest_ts,
           row_number() OVER (ORDER BY _source_ts DESC, payer_id DESC, payment_date DESC, paid_amount DESC)
    FROM eob_versions
),
dated AS (SELECT *, date_trunc('month', @utc_date(_ingest_ts))::DATE AS ingested FROM versions),
books_then AS (
    SELECT * FROM dated
    JOIN (SELECT DISTINCT ingested AS close_month, unnest([false, true]) AS is_closing FROM dated)
        ON ingested < close_month + is_closing::INT
    QUALIFY 1 = row_number() OVER (PARTITION BY feed, record, close_month, is_closing ORDER BY precedence)
)
SELECT feed, date_trunc('month', day)::DATE AS period_month, close_month,
       ifnull(sum(amount) FILTER (NOT is_closing), 0) AS previous_total,
       ifnull(sum(amount) FILTER (is_closing), 0) AS closing_total, closing_total - previous_total AS change_amount,
       (close_month > period_month) IS TRUE AS is_restatement
FROM books_then GROUP BY 1, 2, 3 HAVING change_amount <> 0
