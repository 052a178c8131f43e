SELECT payer_id, procedure_code, denial_reason_code, count(*) AS approx_count,
       (sum(count(*)) OVER ())::BIGINT AS total_denials
FROM pairs WHERE adjudication_status = 'denied' GROUP BY 1, 2, 3 QUALIFY approx_count * 500 >= total_denials
