WITH instants AS (
    SELECT claim_id, _source_ts AS instant FROM claim_versions UNION SELECT claim_id, _source_ts FROM eob_versions
),
eob_instants AS (
    SELECT * FROM eob_versions
    QUALIFY 1 = row_number() OVER (
        PARTITION BY claim_id, eob_id, _source_ts
        ORDER BY payer_id DESC, payment_date DESC, paid_amount DESC, denied_amount DESC, adjusted_amount DESC,
                 adjudication_status DESC)
),
eob_spans AS (
    SELECT *, lead(_source_ts, 1, 'infinity') OVER (PARTITION BY claim_id, eob_id ORDER BY _source_ts) AS until
    FROM eob_instants
),
states AS (
    SELECT i.claim_id, instant,
           bool_or(eob_id IS NULL OR (adjudication_status IN ('pending', 'partial', 'denied')) IS TRUE
                   OR abs(billed_amount - ifnull(paid_amount, 0) - ifnull(denied_amount, 0)) > 0.01) AS is_exception
    FROM instants i
    ASOF JOIN claim_instants c ON c.claim_id = i.claim_id AND instant >= c._source_ts
    LEFT JOIN eob_spans e ON e.claim_id = i.claim_id AND e._source_ts <= instant AND instant < until
    GROUP BY 1, 2
),
turns AS (
    SELECT * FROM states
    QUALIFY is_exception <> lag(is_exception, 1, false) OVER (PARTITION BY claim_id ORDER BY instant)
),
spans AS (
    SELECT *, lead(instant) OVER (PARTITION BY claim_id ORDER BY instant) AS resolved_ts FROM turns QUALIFY is_exception
)
SELECT claim_id, (row_number() OVER (PARTITION BY claim_id ORDER BY instant))::INT AS episode_no, instant AS opened_ts,
       resolved_ts, (@utc_date(resolved_ts) - @utc_date(instant))::INT AS days_to_resolve
FROM spans
