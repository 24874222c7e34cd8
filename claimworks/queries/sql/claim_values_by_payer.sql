WITH per_payer AS (
    SELECT payer_key, count(*) AS claim_count, sum(total_billed_amount) AS total_billed,
           sum(total_paid_amount) AS total_paid
    FROM claims
    GROUP BY ALL
)
SELECT payer_name, payer_category, claim_count, total_billed, total_paid,
       if(total_billed <> 0, total_paid / total_billed, NULL) AS collection_rate
FROM per_payer JOIN payers USING (payer_key)
