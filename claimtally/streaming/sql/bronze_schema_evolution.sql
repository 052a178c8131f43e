SELECT feed, file_path AS _source_file, field_name, count(*) AS value_count, any_value(records) AS record_count
FROM landing_fields JOIN (SELECT file_path, count(*) AS records FROM landing_records GROUP BY 1) USING (file_path)
WHERE json_kind IS NOT NULL AND field_name NOT IN ('_ingest_ts', '_source_ts', '_source_file') AND CASE feed
    WHEN 'claims' THEN field_name NOT IN (
        'claim_id', 'patient_id', 'provider_npi', 'provider_organization', 'payer_id', 'payer_name', 'claim_type',
        'service_date', 'submission_date', 'billed_amount', 'procedure_code', 'diagnosis_code', 'place_of_service')
    WHEN 'eob' THEN field_name NOT IN (
        'eob_id', 'claim_id', 'payer_id', 'payment_date', 'paid_amount', 'denied_amount', 'adjusted_amount',
        'adjudication_status', 'denial_reason_code', 'denial_reason_desc') END
GROUP BY ALL
