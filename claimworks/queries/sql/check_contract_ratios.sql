WITH ranges AS (
    FROM billing_rules
    WHERE rule_type = 'contract_range'
    QUALIFY rule_key = max(rule_key) OVER (PARTITION BY applies_to)
),
paid AS (
    FROM claims LEFT JOIN payers USING (payer_key) LEFT JOIN ranges ON applies_to = payer_type
    WHERE claim_status IN ('Paid', 'Partial Pay')
),
bounded(claim_key, rule_name, actual, low_amount, high_amount) AS (
    SELECT claim_key, 'allowed_ratio', total_allowed_amount,
           total_billed_amount * coalesce(allowed_lo, 0.40),
           total_billed_amount * coalesce(allowed_hi, 0.60)
    FROM paid
    UNION ALL
    SELECT claim_key, 'patient_ratio', patient_responsibility,
           total_allowed_amount * coalesce(patient_lo, 0.10),
           total_allowed_amount * coalesce(patient_hi, 0.20)
    FROM paid
)
SELECT * FROM bounded WHERE low_amount - actual > 0.01 OR actual - high_amount > 0.01
