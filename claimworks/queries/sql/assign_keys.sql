-- with: visits
SELECT encounter_key,
       row_number() OVER (ORDER BY service_date NULLS LAST, patient_key NULLS LAST, encounter_key)
           AS claim_key,
       printf('CLM%08d', claim_key) AS claim_id
FROM visits
