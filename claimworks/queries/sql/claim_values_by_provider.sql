WITH per_provider AS (
    SELECT provider_key, count(*) AS claim_count, sum(total_billed_amount) AS total_billed,
           sum(total_paid_amount) AS total_paid, avg(total_billed_amount) AS avg_claim_value
    FROM claims
    GROUP BY ALL
)
SELECT last_name || ', ' || first_name AS provider_name, specialty,
       claim_count, total_billed, total_paid, avg_claim_value
FROM per_provider JOIN providers USING (provider_key)
