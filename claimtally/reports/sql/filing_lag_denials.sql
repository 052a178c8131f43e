WITH bands AS (
    SELECT payer_id,
           CASE WHEN submission_date >= service_date THEN @bucket(submission_date - service_date) ELSE 'unknown' END
               AS filing_lag,
           count(*) AS claim_count, count(*) FILTER (denials > 0) AS denied_claim_count,
           @total(billed_amount) AS billed_total, @total(denied_total) AS denied_total
    FROM balances GROUP BY 1, 2
)
SELECT *, @percent(denied_claim_count, claim_count) AS denial_rate FROM bands
