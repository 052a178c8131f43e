WITH compared AS (
    SELECT *, to_json((patient_id, provider_npi, provider_organization, payer_id, payer_name, claim_type, service_date,
                       submission_date, billed_amount::VARCHAR, procedure_code, diagnosis_code, place_of_service))
              AS content
    FROM claim_instants
),
changes AS (
    FROM compared QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY claim_id ORDER BY _source_ts)
)
SELECT * EXCLUDE (content, _source_ts), (row_number() OVER history)::INT AS version_no, _source_ts AS valid_from,
       lead(_source_ts) OVER history AS valid_to
FROM changes WINDOW history AS (PARTITION BY claim_id ORDER BY _source_ts)
