SELECT provider_npi, provider_organization, _source_ts
FROM raw_claims
WHERE regexp_full_match(provider_npi, '[0-9]{10}') AND provider_organization <> ''
QUALIFY 1 = row_number() OVER (PARTITION BY provider_npi ORDER BY _source_ts DESC, provider_organization DESC)
