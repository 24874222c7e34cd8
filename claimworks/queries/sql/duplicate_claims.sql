WITH billed AS (
    SELECT claim_key, patient_key, provider_key, c.service_date_key, total_paid_amount,
           list(DISTINCT procedure_code_key ORDER BY procedure_code_key) AS procedures
    FROM claims c JOIN claim_lines USING (claim_key)
    WHERE coalesce(claim_status, '') NOT IN ('999 Rejected', '277CA Rejected')
      AND patient_key IS NOT NULL AND provider_key IS NOT NULL
      AND c.service_date_key IS NOT NULL AND procedure_code_key IS NOT NULL
    GROUP BY ALL
)
SELECT claim_key, min(claim_key) OVER visit AS first_claim_key, count(*) OVER visit AS group_size,
       total_paid_amount
FROM billed
WINDOW visit AS (PARTITION BY patient_key, provider_key, service_date_key, procedures)
QUALIFY claim_key > first_claim_key
