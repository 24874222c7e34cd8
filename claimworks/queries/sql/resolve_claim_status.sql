WITH latest AS (
    FROM payments
    QUALIFY 1 = row_number() OVER (
        PARTITION BY claim_key ORDER BY payment_date DESC NULLS LAST, payment_key DESC
    )
),
rejected AS (FROM acknowledgments WHERE status = 'Rejected'),
derived AS (
    SELECT claim_key, claim_status AS previous_status,
           CASE WHEN claim_key IN (SELECT claim_key FROM rejected WHERE transaction_type = '999')
                    THEN ['999 Rejected', 'R']
                WHEN claim_key IN (SELECT claim_key FROM rejected WHERE transaction_type = '277CA')
                    THEN ['277CA Rejected', 'A7']
                WHEN payment_key IS NULL THEN ['Pending', '19']
                WHEN denial_category IS NOT NULL THEN ['Denied', '4']
                WHEN paid_amount + latest.patient_responsibility < allowed_amount
                    THEN ['Partial Pay', '2']
                ELSE ['Paid', '1']
           END AS verdict
    FROM claims LEFT JOIN latest USING (claim_key)
)
SELECT claim_key, previous_status, verdict[1] AS claim_status, verdict[2] AS claim_status_code
FROM derived
WHERE verdict[1] IS DISTINCT FROM previous_status
