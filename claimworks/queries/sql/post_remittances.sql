-- with: distinct_facts
WITH net AS (
    SELECT claim_key, count(*) AS remittance_count, sum(coalesce(paid_amount, 0)) AS new_paid,
           sum(coalesce(patient_responsibility, 0)) AS new_patient
    FROM remits
    GROUP BY ALL
)
SELECT claim_key, remittance_count, total_paid_amount AS previous_paid, new_paid, new_patient,
       if(total_billed_amount < new_paid + new_patient, 0,
          total_billed_amount - new_paid - new_patient) AS new_adjustment
FROM claims JOIN net USING (claim_key)
WHERE new_paid IS DISTINCT FROM total_paid_amount
   OR new_patient IS DISTINCT FROM patient_responsibility
   OR new_adjustment IS DISTINCT FROM total_adjustment_amount
