SELECT *, quantile_disc(paid_rate, 0.5) OVER peers AS usual_rate, count(*) OVER peers AS peer_count
FROM (SELECT claim_id, payer_id, procedure_code, billed_amount, paid_total,
             @percent(paid_total, billed_amount) AS paid_rate
      FROM balances WHERE payer_id IS NOT NULL AND procedure_code IS NOT NULL AND paid_total > 0)
WINDOW peers AS (PARTITION BY payer_id, procedure_code)
QUALIFY paid_rate * 10 < usual_rate * 8
