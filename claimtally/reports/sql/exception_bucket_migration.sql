SELECT from_bucket, to_bucket, count(*) AS claim_count, @total(in_may) AS outstanding_before,
       @total(in_june) AS outstanding_after
FROM (SELECT ifnull(min(ar_aging_bucket) FILTER (scope = 'may'), 'none') AS from_bucket,
             ifnull(min(ar_aging_bucket) FILTER (scope = 'raw'), 'none') AS to_bucket,
             sum(variance_amount) FILTER (scope = 'may') AS in_may,
             sum(variance_amount) FILTER (scope = 'raw') AS in_june
      FROM any_exceptions WHERE scope IN ('may', 'raw') GROUP BY claim_id)
GROUP BY 1, 2
