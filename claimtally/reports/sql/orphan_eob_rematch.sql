SELECT o.claim_id, eob_id, paid_amount, count(c.claim_id) AS candidate_count,
       CASE WHEN candidate_count = 1 THEN min(c.claim_id) END AS matched_claim_id,
       CASE WHEN candidate_count = 1
            THEN (min(billed_amount) - list_sum([0, paid_amount, denied_amount]))::DECIMAL(20, 2) END AS variance_amount
FROM (FROM eobs ANTI JOIN claims USING (claim_id)) o
LEFT JOIN claims c ON nullif(upper(regexp_replace(o.claim_id, '[^A-Za-z0-9]', '', 'g')), '')
                    = upper(regexp_replace(c.claim_id, '[^A-Za-z0-9]', '', 'g'))
GROUP BY o.claim_id, eob_id, paid_amount, denied_amount
