-- with: distinct_facts
SELECT claim_key, payer_key,
       greatest(total_allowed_amount - coalesce(c.patient_responsibility, 0), 0) AS owed_amount,
       count(*) AS remittance_count, max(payment_date) AS last_payment_date,
       sum(paid_amount) AS net_paid, net_paid - owed_amount AS overpaid_amount
FROM claims c JOIN remits USING (claim_key)
WHERE total_allowed_amount IS NOT NULL
GROUP BY claim_key, payer_key, total_allowed_amount, c.patient_responsibility
HAVING net_paid > owed_amount
