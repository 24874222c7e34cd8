-- Every value of the warehouse tables as text, with the rules declared for its column.
declared(table_name, column_name, required, max_length) AS (
    VALUES
    ('locations', 'location_name', true, 100), ('locations', 'address_line1', false, 200),
    ('locations', 'city', false, 100), ('locations', 'state', false, 2),
    ('locations', 'zip_code', false, 10), ('locations', 'phone', false, 20),
    ('locations', 'tax_id', false, 20), ('locations', 'group_npi', false, 10),
    ('payers', 'payer_id', true, 20), ('payers', 'payer_name', true, 200),
    ('payers', 'payer_type', true, 50), ('payers', 'payer_category', true, 50),
    ('providers', 'provider_npi', true, 10), ('providers', 'first_name', true, 100),
    ('providers', 'last_name', true, 100), ('providers', 'specialty', true, 100),
    ('providers', 'provider_type', true, 10), ('providers', 'location_key', true, NULL),
    ('providers', 'dea_number', false, 20),
    ('medical_codes', 'code', true, 10), ('medical_codes', 'description', true, 500),
    ('medical_codes', 'category', true, 100),
    ('patients', 'patient_id', true, 20), ('patients', 'first_name', true, 100),
    ('patients', 'last_name', true, 100), ('patients', 'date_of_birth', true, NULL),
    ('patients', 'gender', true, 1), ('patients', 'address_line1', false, 200),
    ('patients', 'city', false, 100), ('patients', 'state', false, 2),
    ('patients', 'zip_code', false, 10), ('patients', 'phone', false, 20),
    ('patients', 'insurance_member_id', false, 30),
    ('claims', 'claim_id', true, 30), ('claims', 'patient_key', true, NULL),
    ('claims', 'provider_key', true, NULL), ('claims', 'location_key', true, NULL),
    ('claims', 'payer_key', true, NULL), ('claims', 'service_date_key', true, NULL),
    ('claims', 'submission_date_key', true, NULL), ('claims', 'transaction_type', true, 10),
    ('claims', 'claim_status', true, 50), ('claims', 'interchange_id', false, 30),
    ('claims', 'functional_group_id', false, 30), ('claims', 'claim_status_code', false, 10),
    ('claims', 'prior_auth_number', false, 30), ('claims', 'referral_number', false, 30),
    ('claim_lines', 'claim_key', true, NULL), ('claim_lines', 'line_number', true, NULL),
    ('claim_lines', 'procedure_code_key', true, NULL),
    ('claim_lines', 'diagnosis_code_key', true, NULL),
    ('claim_lines', 'service_date_key', true, NULL), ('claim_lines', 'units', true, NULL),
    ('claim_lines', 'modifier1', false, 5), ('claim_lines', 'modifier2', false, 5),
    ('claim_lines', 'revenue_code', false, 10),
    ('acknowledgments', 'claim_key', true, NULL), ('acknowledgments', 'transaction_type', true, 10),
    ('acknowledgments', 'acknowledgment_date_key', true, NULL),
    ('acknowledgments', 'acknowledgment_date', true, NULL), ('acknowledgments', 'status', true, 20),
    ('acknowledgments', 'rejection_reason_code', false, 20),
    ('acknowledgments', 'rejection_reason_description', false, 500),
    ('acknowledgments', 'interchange_control_number', false, 20),
    ('acknowledgments', 'functional_group_control_number', false, 20),
    ('acknowledgments', 'transaction_set_control_number', false, 20),
    ('payments', 'claim_key', true, NULL), ('payments', 'remittance_number', true, 30),
    ('payments', 'payment_date_key', true, NULL), ('payments', 'payment_date', true, NULL),
    ('payments', 'carc', false, 10), ('payments', 'rarc', false, 10),
    ('payments', 'denial_category', false, 100), ('payments', 'payment_method', false, 10),
    ('payments', 'check_eft_number', false, 30)
),
all_rows AS (
    SELECT 'locations' AS table_name, location_key AS row_key, to_json(t) AS doc FROM locations t
    UNION ALL SELECT 'payers', payer_key, to_json(t) FROM payers t
    UNION ALL SELECT 'providers', provider_key, to_json(t) FROM providers t
    UNION ALL SELECT 'medical_codes', code_key, to_json(t) FROM medical_codes t
    UNION ALL SELECT 'patients', patient_key, to_json(t) FROM patients t
    UNION ALL SELECT 'claims', claim_key, to_json(t) FROM claims t
    UNION ALL SELECT 'claim_lines', claim_line_key, to_json(t) FROM claim_lines t
    UNION ALL SELECT 'acknowledgments', acknowledgment_key, to_json(t) FROM acknowledgments t
    UNION ALL SELECT 'payments', payment_key, to_json(t) FROM payments t
),
cells AS (
    SELECT DISTINCT table_name, row_key, column_name, required, max_length,
           doc ->> column_name AS cell,
           column_name IN ('line_number', 'units') AS is_byte,
           CASE table_name || '.' || column_name
               WHEN 'providers.provider_type' THEN ['MD', 'NP', 'PA']
               WHEN 'acknowledgments.transaction_type' THEN ['999', '277CA']
               WHEN 'acknowledgments.status' THEN ['Accepted', 'Rejected']
               WHEN 'payments.payment_method' THEN ['EFT', 'CHK']
           END AS choices
    FROM all_rows JOIN declared USING (table_name)
)
