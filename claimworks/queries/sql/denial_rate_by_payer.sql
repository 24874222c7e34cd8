WITH per_payer AS (
    SELECT payer_key, count(*) AS total_claims,
           count(*) FILTER (claim_status = 'Denied') AS denied_claims,
           sum(total_billed_amount) - sum(total_paid_amount) AS revenue_lost
    FROM claims
    GROUP BY ALL
)
SELECT payer_name, payer_category, total_claims, denied_claims,
       100 * denied_claims / total_claims AS denial_pct, revenue_lost
FROM per_payer JOIN payers USING (payer_key)
