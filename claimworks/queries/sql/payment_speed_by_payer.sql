-- with: distinct_facts
WITH per_payer AS (
    SELECT payer_key, count(days_to_payment) AS payment_count, avg(days_to_payment) AS mean_days,
           min(days_to_payment) AS min_days, max(days_to_payment) AS max_days
    FROM remits JOIN claims USING (claim_key)
    GROUP BY ALL
)
SELECT payer_name, payer_category, payment_count, mean_days AS avg_days_to_payment,
       min_days, max_days
FROM per_payer JOIN payers USING (payer_key)
WHERE payment_count > 0
