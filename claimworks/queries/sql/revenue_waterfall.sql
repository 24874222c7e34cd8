WITH amounts AS (
    SELECT payer_key, claim_status, claim_status IN ('Paid', 'Partial Pay') AS collects,
           coalesce(total_billed_amount, 0) AS billed, coalesce(total_allowed_amount, 0) AS allowed,
           coalesce(total_paid_amount, 0) AS paid, coalesce(patient_responsibility, 0) AS patient
    FROM claims JOIN payers USING (payer_key)
)
SELECT payer_key, sum(billed) AS billed_amount,
       sum(if(collects OR claim_status = 'Denied', 0, billed)) AS undecided_amount,
       sum(if(claim_status = 'Denied', billed, 0)) AS denied_amount,
       sum(if(collects, billed - allowed, 0)) AS contractual_amount,
       billed_amount - undecided_amount - denied_amount - contractual_amount
           - sum(if(collects, patient + paid, 0)) AS short_paid_amount,
       sum(if(collects, patient, 0)) AS patient_amount,
       sum(if(collects, paid, 0)) AS paid_amount
FROM amounts
GROUP BY payer_key
