-- with: distinct_facts
WITH summed AS (
    SELECT c.claim_key, c.claim_status, c.total_billed_amount AS billed,
           c.total_allowed_amount AS allowed, c.total_paid_amount AS paid,
           c.total_adjustment_amount AS adjustment, c.patient_responsibility AS patient,
           count(l.claim_line_key) AS line_count, sum(l.charge_amount) AS line_charges,
           sum(l.allowed_amount) AS line_allowed, sum(l.paid_amount) AS line_paid
    FROM claims c LEFT JOIN lines l USING (claim_key)
    GROUP BY ALL
),
latest AS (
    FROM remits
    QUALIFY 1 = row_number() OVER (
        PARTITION BY claim_key ORDER BY payment_date DESC NULLS LAST, payment_key DESC
    )
),
compared(claim_key, rule_name, expected, actual, tolerance) AS (
    SELECT claim_key, unnest(['lines_billed', 'lines_allowed', 'lines_paid']),
           unnest([if(claim_status IN ('999 Rejected', '277CA Rejected'), 0, line_charges),
                   line_allowed, line_paid]),
           unnest([billed, allowed, paid]),
           0.01 * line_count + 0.000001 * abs(coalesce(billed, 0))
    FROM summed
    UNION ALL
    SELECT claim_key, 'balance', paid + patient + adjustment, billed, 0 FROM summed
    UNION ALL
    SELECT claim_key,
           unnest(['remit_billed', 'remit_allowed', 'remit_paid', 'remit_adjustment',
                   'remit_patient']),
           unnest([billed_amount, allowed_amount, paid_amount, adjustment_amount,
                   patient_responsibility]),
           unnest([billed, allowed, paid, adjustment, patient]), 0
    FROM summed JOIN latest USING (claim_key)
)
SELECT claim_key, rule_name, expected, actual, actual - expected AS difference
FROM compared
WHERE abs(actual - expected) > tolerance OR (actual IS NULL) <> (expected IS NULL)
