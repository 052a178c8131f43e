WITH fields AS (
    SELECT claim_id, _source_ts, provider_organization, billed_amount,
           unnest(['patient_id', 'provider_npi', 'provider_organization', 'payer_id', 'payer_name', 'claim_type',
                   'service_date', 'submission_date', 'billed_amount', 'procedure_code', 'diagnosis_code',
                   'place_of_service']) AS field_name,
           unnest([patient_id, provider_npi, provider_organization, payer_id, payer_name, claim_type,
                   service_date::VARCHAR, submission_date::VARCHAR, billed_amount::VARCHAR, procedure_code,
                   diagnosis_code, place_of_service]) AS content
    FROM claim_instants
),
changes AS (
    SELECT *, billed_amount - lag(billed_amount) OVER history AS difference
    FROM fields WINDOW history AS (PARTITION BY claim_id, field_name ORDER BY _source_ts)
    QUALIFY row_number() OVER history > 1 AND content IS DISTINCT FROM lag(content) OVER history
)
SELECT provider_organization, field_name, count(*) AS correction_count, @total(difference) AS charge_change
FROM changes GROUP BY 1, 2
