-- with: visits, priced, adjudicated, dated
WITH catalog AS (
    FROM billing_rules
    WHERE rule_type = 'denial_category'
    QUALIFY rule_key = max(rule_key) OVER (PARTITION BY applies_to)
)
SELECT encounter_key, row_number() OVER (ORDER BY encounter_key) AS payment_key, payment_date,
       billed_amount, allowed_amount, paid_amount, patient_responsibility, adjustment_amount,
       if(outcome = 'Denied', catalog.carc, dated.carc) AS carc,
       if(outcome = 'Denied', catalog.rarc, dated.rarc) AS rarc,
       if(outcome = 'Denied', denial_category, NULL) AS denial_category,
       days_to_payment, payment_method, remittance_number, check_eft_number
FROM adjudicated
JOIN dated USING (encounter_key, outcome)
LEFT JOIN catalog ON applies_to = denial_category
WHERE outcome IN ('Paid', 'Partial Pay', 'Denied')
