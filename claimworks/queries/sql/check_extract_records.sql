-- with: fields
WITH declared(extract_name, place, column_name, required, kind, max_length) AS (
    VALUES
    ('claims', 1, 'claim_key', true, 'bigint', NULL),
    ('claims', 2, 'claim_id', true, 'text', 30),
    ('claims', 3, 'patient_key', true, 'bigint', NULL),
    ('claims', 4, 'provider_key', true, 'bigint', NULL),
    ('claims', 5, 'location_key', true, 'bigint', NULL),
    ('claims', 6, 'payer_key', true, 'bigint', NULL),
    ('claims', 7, 'service_date_key', true, 'int', NULL),
    ('claims', 8, 'submission_date_key', true, 'int', NULL),
    ('claims', 9, 'transaction_type', true, 'text', 10),
    ('claims', 10, 'claim_status', true, 'text', 50),
    ('claims', 11, 'interchange_id', false, 'text', 30),
    ('claims', 12, 'functional_group_id', false, 'text', 30),
    ('claims', 13, 'total_billed_amount', false, 'amount', NULL),
    ('claims', 14, 'total_allowed_amount', false, 'amount', NULL),
    ('claims', 15, 'total_paid_amount', false, 'amount', NULL),
    ('claims', 16, 'total_adjustment_amount', false, 'amount', NULL),
    ('claims', 17, 'patient_responsibility', false, 'amount', NULL),
    ('claims', 18, 'claim_status_code', false, 'text', 10),
    ('claims', 19, 'prior_auth_number', false, 'text', 30),
    ('claims', 20, 'referral_number', false, 'text', 30),
    ('patients', 1, 'patient_key', true, 'bigint', NULL),
    ('patients', 2, 'patient_id', true, 'text', 20),
    ('patients', 3, 'first_name', true, 'text', 100),
    ('patients', 4, 'last_name', true, 'text', 100),
    ('patients', 5, 'date_of_birth', true, 'date', NULL),
    ('patients', 6, 'gender', true, 'text', 1),
    ('patients', 7, 'address_line1', false, 'text', 200),
    ('patients', 8, 'city', false, 'text', 100),
    ('patients', 9, 'state', false, 'text', 2),
    ('patients', 10, 'zip_code', false, 'text', 10),
    ('patients', 11, 'phone', false, 'text', 20),
    ('patients', 12, 'insurance_member_id', false, 'text', 30),
    ('patients', 13, 'primary_payer_key', false, 'bigint', NULL)
),
checked AS (
    SELECT *, coalesce(len(texts), 0) = if(extract_name = 'claims', 20, 13) AS well_formed
    FROM fields
    WHERE extract_name IN ('claims', 'patients')
      AND texts[1] IS DISTINCT FROM if(extract_name = 'claims', 'claim_key', 'patient_key')
),
judged AS (
    SELECT record_key, column_name, extract_name, texts[place] AS raw_value,
           CASE WHEN raw_value IS NULL THEN if(required, 'required', NULL)
                WHEN length(raw_value) > max_length THEN 'too_long'
                WHEN kind = 'bigint' AND integers[place] IS NULL
                  OR kind = 'int' AND TRY_CAST(integers[place] AS INTEGER) IS NULL
                  OR kind = 'amount' AND amounts[place] IS NULL
                  OR kind = 'date'
                     AND TRY_CAST(raw_value AS DATE)::VARCHAR IS DISTINCT FROM raw_value
                THEN 'unreadable'
           END AS rule_name
    FROM checked JOIN declared USING (extract_name)
    WHERE well_formed
)
SELECT record_key, column_name, extract_name, rule_name, raw_value
FROM judged WHERE rule_name IS NOT NULL
UNION ALL
SELECT record_key, 'csv_text', extract_name, 'field_count', NULL FROM checked WHERE NOT well_formed
