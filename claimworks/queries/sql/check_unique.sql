WITH keyed(table_name, column_name, key_value) AS (
    SELECT 'locations', 'location_key', location_key::VARCHAR FROM locations
    UNION ALL SELECT 'payers', 'payer_key', payer_key::VARCHAR FROM payers
    UNION ALL SELECT 'providers', 'provider_key', provider_key::VARCHAR FROM providers
    UNION ALL SELECT 'providers', 'provider_npi', provider_npi FROM providers
    UNION ALL SELECT 'patients', 'patient_key', patient_key::VARCHAR FROM patients
    UNION ALL SELECT 'medical_codes', 'code_key', code_key::VARCHAR FROM medical_codes
    UNION ALL SELECT 'claims', 'claim_key', claim_key::VARCHAR FROM claims
    UNION ALL SELECT 'claims', 'claim_id', claim_id FROM claims
    UNION ALL SELECT 'claim_lines', 'claim_line_key', claim_line_key::VARCHAR FROM claim_lines
    UNION ALL SELECT 'payments', 'payment_key', payment_key::VARCHAR FROM payments
    UNION ALL
    SELECT 'acknowledgments', 'acknowledgment_key', acknowledgment_key::VARCHAR FROM acknowledgments
)
SELECT *, count(*) AS row_count
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
