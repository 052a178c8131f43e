-- Shared by all cross-checks. Tables named any_* hold three scopes side by side: 'raw' is the raw tables, 'may' is
-- their rows ingested before June 2025, and 'all' is the raw tables plus the landing files.
WITH
landing_lines AS (
    SELECT *, CASE WHEN json_valid(line_text) THEN json_type(line_text) = 'OBJECT' ELSE false END AS is_record
    FROM (SELECT feed, file_path, modified_at, unnest(regexp_split_to_array(content, '\r?\n')) AS line_text
          FROM landing_files)
    WHERE regexp_matches(line_text, '[^ \t]')
),
landing_records AS MATERIALIZED (SELECT * EXCLUDE (is_record) FROM landing_lines WHERE is_record),
landing_fields AS (
    SELECT feed, file_path, field_name, nullif(json_type(line_text, '/' || field_name), 'NULL') AS json_kind
    FROM (SELECT *, unnest(list_distinct(json_keys(line_text))) AS field_name FROM landing_records)
),
landed_claims AS (
    SELECT @field(claim_id), @field(patient_id), @field(provider_npi), @field(provider_organization), @field(payer_id),
           @field(payer_name), @field(claim_type), @field(service_date), @field(submission_date), @field(billed_amount),
           @field(procedure_code), @field(diagnosis_code), @field(place_of_service),
           now() AS _ingest_ts, modified_at AS _source_ts, file_path AS _source_file
    FROM landing_records WHERE feed = 'claims'
),
landed_eobs AS (
    SELECT @field(eob_id), @field(claim_id), @field(payer_id), @field(payment_date), @field(paid_amount),
           @field(denied_amount), @field(adjusted_amount), @field(adjudication_status), @field(denial_reason_code),
           @field(denial_reason_desc), now() AS _ingest_ts, modified_at AS _source_ts, file_path AS _source_file
    FROM landing_records WHERE feed = 'eob'
),
any_claim_records AS (
    SELECT * REPLACE (@date(service_date) AS service_date, @date(submission_date) AS submission_date,
                      @amount(billed_amount) AS billed_amount)
    FROM (SELECT *, 'raw' AS scope FROM raw_claims
          UNION ALL SELECT *, 'may' FROM raw_claims WHERE _ingest_ts < TIMESTAMPTZ '2025-06-01 00:00:00+00'
          UNION ALL SELECT *, 'all' FROM raw_claims
          UNION ALL SELECT *, 'all' FROM landed_claims)
),
any_eob_records AS (
    SELECT * REPLACE (@date(payment_date) AS payment_date, @amount(paid_amount) AS paid_amount,
                      @amount(denied_amount) AS denied_amount, @amount(adjusted_amount) AS adjusted_amount)
    FROM (SELECT *, 'raw' AS scope FROM raw_eobs
          UNION ALL SELECT *, 'may' FROM raw_eobs WHERE _ingest_ts < TIMESTAMPTZ '2025-06-01 00:00:00+00'
          UNION ALL SELECT *, 'all' FROM raw_eobs
          UNION ALL SELECT *, 'all' FROM landed_eobs)
),
any_claims AS (
    SELECT *, (year(service_date) + (month(service_date) >= 7)::INT)::INT AS fiscal_year,
           ((month(service_date) + 5) % 12 + 1)::INT AS fiscal_period
    FROM any_claim_records
    WHERE claim_id IS NOT NULL AND service_date IS NOT NULL AND billed_amount > 0
    QUALIFY 1 = row_number() OVER (
        PARTITION BY scope, claim_id
        ORDER BY _source_ts DESC, patient_id DESC, provider_npi DESC, provider_organization DESC, payer_id DESC,
                 payer_name DESC, claim_type DESC, service_date DESC, submission_date DESC, billed_amount DESC,
                 procedure_code DESC, diagnosis_code DESC, place_of_service DESC, _ingest_ts DESC, _source_file DESC)
),
any_eobs AS (
    SELECT * FROM any_eob_records
    WHERE claim_id IS NOT NULL AND eob_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY scope, claim_id, eob_id
        ORDER BY _source_ts DESC, payer_id DESC, payment_date DESC, paid_amount DESC, denied_amount DESC,
                 adjusted_amount DESC, adjudication_status DESC, denial_reason_code DESC, denial_reason_desc DESC,
                 _ingest_ts DESC, _source_file DESC)
),
any_pairs AS (
    SELECT c.*, e.eob_id, e.payer_id AS remitting_payer_id, e.payment_date, e.paid_amount, e.denied_amount,
           e.adjusted_amount, e.adjudication_status, e.denial_reason_code, e.denial_reason_desc, e._source_ts AS eob_ts,
           (c.billed_amount - ifnull(e.paid_amount, 0) - ifnull(e.denied_amount, 0))::DECIMAL(20, 2) AS variance_amount
    FROM any_claims c LEFT JOIN any_eobs e USING (scope, claim_id)
),
any_exceptions AS (
    SELECT * REPLACE (ifnull(paid_amount, 0) AS paid_amount, ifnull(denied_amount, 0) AS denied_amount,
                      ifnull(adjudication_status, 'unsubmitted') AS adjudication_status),
           (as_of - service_date)::INT AS days_outstanding, @bucket(as_of - service_date) AS ar_aging_bucket
    FROM any_pairs
    JOIN (VALUES ('may', DATE '2025-05-31'), ('raw', DATE '2025-06-30'), ('all', DATE '2025-08-31')) t(scope, as_of)
        USING (scope)
    WHERE eob_id IS NULL OR adjudication_status IN ('pending', 'partial', 'denied') OR abs(variance_amount) > 0.01
),
claim_records AS (
    SELECT * EXCLUDE (scope), (claim_id IS NOT NULL AND service_date IS NOT NULL AND billed_amount > 0) IS TRUE AS ok
    FROM any_claim_records WHERE scope = 'raw'
),
eob_records AS (
    SELECT * EXCLUDE (scope), claim_id IS NOT NULL AND eob_id IS NOT NULL AS ok FROM any_eob_records WHERE scope = 'raw'
),
claim_versions AS (SELECT * EXCLUDE (ok) FROM claim_records WHERE ok),
eob_versions AS (SELECT * EXCLUDE (ok) FROM eob_records WHERE ok),
claim_instants AS (
    SELECT * EXCLUDE (_ingest_ts, _source_file) FROM claim_versions
    QUALIFY 1 = row_number() OVER (
        PARTITION BY claim_id, _source_ts
        ORDER BY patient_id DESC, provider_npi DESC, provider_organization DESC, payer_id DESC, payer_name DESC,
                 claim_type DESC, service_date DESC, submission_date DESC, billed_amount DESC, procedure_code DESC,
                 diagnosis_code DESC, place_of_service DESC)
),
claims AS (SELECT * EXCLUDE (scope) FROM any_claims WHERE scope = 'raw'),
eobs AS (SELECT * EXCLUDE (scope) FROM any_eobs WHERE scope = 'raw'),
pairs AS (SELECT * EXCLUDE (scope) FROM any_pairs WHERE scope = 'raw'),
exceptions AS (SELECT * EXCLUDE (scope) FROM any_exceptions WHERE scope = 'raw'),
balances AS (
    SELECT *, billed_amount - paid_total - denied_total AS variance_amount,
           billed_amount - paid_total - denied_total - adjusted_total AS balance,
           CASE WHEN eob_count = 0 THEN 'unsubmitted' WHEN balance > 0.01 THEN 'open'
                WHEN balance < -0.01 THEN 'overpaid' ELSE 'settled' END AS balance_state,
           CASE WHEN first_paid >= submission_date THEN (first_paid - submission_date)::INT END AS days_to_pay
    FROM claims JOIN (
        SELECT claim_id, count(eob_id) AS eob_count, @total(paid_amount) AS paid_total,
               @total(denied_amount) AS denied_total, @total(adjusted_amount) AS adjusted_total,
               count(*) FILTER (adjudication_status = 'denied') AS denials,
               count(*) FILTER (adjudication_status = 'paid') AS payments,
               min(payment_date) FILTER (paid_amount > 0) AS first_paid
        FROM pairs GROUP BY claim_id
    ) USING (claim_id)
),
calendar AS (
    SELECT range::DATE AS calendar_date, (year(range) + (month(range) >= 7)::INT)::INT AS fiscal_year,
           ((month(range) + 5) % 12 + 1)::INT AS fiscal_period, printf('P%02d', fiscal_period) AS fiscal_period_label,
           isodow(range) >= 6 AS is_weekend
    FROM range(DATE '2020-07-01', DATE '2030-07-01', INTERVAL 1 DAY)
),
report_months AS (SELECT range::DATE AS month_start FROM range(DATE '2022-07-01', DATE '2025-07-01', INTERVAL 1 MONTH)),
tag_events AS (
    SELECT DISTINCT event_id, event_time, action_name, params ->> 'tag_key' AS tag_key,
           params ->> 'tag_value' AS tag_value, params ->> 'securable_name' AS securable_name
    FROM (SELECT *, try_cast(request_params AS JSON) AS params FROM audit_log)
    WHERE event_time > TIMESTAMPTZ '2025-01-01 00:00:00+00' AND starts_with(params ->> 'tag_key', 'semantic_')
      AND action_name IN ('CreateSecurableTagAssignment', 'UpdateTagSecurableAssignments',
                          'createEntityTagAssignment', 'updateEntityTagAssignment')
)
