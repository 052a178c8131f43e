WITH answered AS (FROM balances WHERE eob_count > 0),
patterns AS (
    SELECT payer_id, provider_npi, procedure_code, claim_type, place_of_service, count(*) AS claim_count,
           count(*) FILTER (denials > 0) AS denied_count,
           5 - bit_count(grouping(payer_id, provider_npi, procedure_code, claim_type, place_of_service)) AS fixed,
           (SELECT count(*) FROM answered) AS all_claims,
           (SELECT count(*) FROM answered WHERE denials > 0) AS all_denied
    FROM answered GROUP BY CUBE (payer_id, provider_npi, procedure_code, claim_type, place_of_service)
)
SELECT * EXCLUDE (fixed, all_claims, all_denied), denied_count / claim_count AS confidence,
       confidence / (all_denied / all_claims) AS lift
FROM patterns
WHERE fixed BETWEEN 1 AND 3
  AND fixed = list_count([payer_id, provider_npi, procedure_code, claim_type, place_of_service])
  AND denied_count >= 5 AND denied_count * 1000 >= all_denied
  AND denied_count * all_claims >= 2 * all_denied * claim_count
