SELECT * EXCLUDE (ok) FROM claim_records WHERE claim_id IS NOT NULL
