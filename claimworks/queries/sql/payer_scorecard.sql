-- with: distinct_facts, answered_claims
SELECT payer_key, payer_name,
       count(*) FILTER (claim_status IN ('Paid', 'Partial Pay', 'Denied')) AS adjudicated_claims,
       count(*) FILTER (claim_status = 'Denied') / nullif(adjudicated_claims, 0)
           AS observed_denial_rate,
       denial_rate AS expected_denial_rate,
       observed_denial_rate - denial_rate AS denial_rate_gap,
       sum(day_sum) / nullif(sum(timed), 0) AS observed_days,
       avg_days_to_payment AS expected_days,
       observed_days - avg_days_to_payment AS days_gap
FROM payers LEFT JOIN answered_claims USING (payer_key)
GROUP BY payer_key, payer_name, denial_rate, avg_days_to_payment
