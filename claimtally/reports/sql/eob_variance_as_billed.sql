SELECT p.claim_id, eob_id, variance_amount, v.billed_amount AS billed_then,
       (v.billed_amount - list_sum([0, paid_amount, denied_amount]))::DECIMAL(20, 2) AS variance_then,
       (p.billed_amount - v.billed_amount)::DECIMAL(20, 2) AS restated_amount
FROM (FROM pairs WHERE eob_id IS NOT NULL) p
ASOF LEFT JOIN claim_instants v ON p.claim_id = v.claim_id AND p.eob_ts >= v._source_ts
