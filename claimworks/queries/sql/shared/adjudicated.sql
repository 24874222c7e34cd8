unfloored AS (
    SELECT encounter_key, outcome,
           outcome IN ('999 Rejected', '277CA Rejected') AS rejected,
           if(rejected, 0, total_billed_amount) AS b,
           if(rejected, 0, round_even(b * allowed_ratio, 2)::DECIMAL(22, 2)) AS a,
           if(outcome IN ('Paid', 'Partial Pay'),
              round_even(a * patient_ratio, 2)::DECIMAL(22, 2), 0) AS r,
           CASE outcome
               WHEN 'Paid' THEN a - r
               WHEN 'Partial Pay' THEN round_even(a * partial_ratio, 2)::DECIMAL(22, 2) - r
               ELSE 0
           END AS p
    FROM visits JOIN totalled USING (encounter_key)
    WHERE outcome IN ('Paid', 'Partial Pay', 'Denied', 'Pending', '999 Rejected', '277CA Rejected')
),
adjudicated AS (
    SELECT encounter_key, outcome, b AS billed_amount, a AS allowed_amount,
           if(p < 0, 0, p) AS paid_amount,
           if(r < 0, 0, r) AS patient_responsibility,
           if(b < paid_amount + patient_responsibility, 0,
              b - paid_amount - patient_responsibility) AS adjustment_amount
    FROM unfloored
)
