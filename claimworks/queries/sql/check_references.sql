-- with: days
WITH links(table_name, column_name, row_key, missing_key, parent) AS (
    SELECT 'providers', 'location_key', provider_key, location_key, 'location' FROM providers
    UNION SELECT 'patients', 'primary_payer_key', patient_key, primary_payer_key, 'payer'
          FROM patients
    UNION SELECT 'claims',
                 unnest(['patient_key', 'provider_key', 'location_key', 'payer_key',
                         'service_date_key', 'submission_date_key']),
                 claim_key,
                 unnest([patient_key, provider_key, location_key, payer_key,
                         service_date_key, submission_date_key]),
                 unnest(['patient', 'provider', 'location', 'payer', 'day', 'day'])
          FROM claims
    UNION SELECT 'claim_lines',
                 unnest(['claim_key', 'procedure_code_key', 'diagnosis_code_key',
                         'service_date_key']),
                 claim_line_key,
                 unnest([claim_key, procedure_code_key, diagnosis_code_key, service_date_key]),
                 unnest(['claim', 'code', 'code', 'day'])
          FROM claim_lines
    UNION SELECT 'acknowledgments', unnest(['claim_key', 'acknowledgment_date_key']),
                 acknowledgment_key, unnest([claim_key, acknowledgment_date_key]),
                 unnest(['claim', 'day'])
          FROM acknowledgments
    UNION SELECT 'payments', unnest(['claim_key', 'payment_date_key']), payment_key,
                 unnest([claim_key, payment_date_key]), unnest(['claim', 'day'])
          FROM payments
),
parents(parent, missing_key) AS (
    SELECT 'location', location_key FROM locations
    UNION ALL SELECT 'payer', payer_key FROM payers
    UNION ALL SELECT 'provider', provider_key FROM providers
    UNION ALL SELECT 'patient', patient_key FROM patients
    UNION ALL SELECT 'code', code_key FROM medical_codes
    UNION ALL SELECT 'claim', claim_key FROM claims
    UNION ALL SELECT 'day', date_key FROM days
)
SELECT table_name, column_name, row_key, missing_key
FROM links ANTI JOIN parents USING (parent, missing_key)
WHERE missing_key IS NOT NULL
