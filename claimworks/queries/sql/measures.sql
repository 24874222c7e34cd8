-- with: distinct_facts, answered_claims
SELECT payer_type, state AS patient_state,
       sum(total_billed_amount) AS total_billed, sum(total_paid_amount) AS total_paid,
       total_paid / nullif(total_billed, 0) AS collection_rate,
       count(*) FILTER (claim_status = 'Denied') / count(*) AS denial_rate,
       sum(day_sum) / nullif(sum(timed), 0) AS avg_days_to_payment,
       sum(acceptances) / nullif(sum(answers), 0) AS first_pass_rate
FROM answered_claims LEFT JOIN payers USING (payer_key) LEFT JOIN patients USING (patient_key)
GROUP BY payer_type, state
