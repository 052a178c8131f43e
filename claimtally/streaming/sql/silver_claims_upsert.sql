SELECT * EXCLUDE (fiscal_year, fiscal_period) FROM claims
