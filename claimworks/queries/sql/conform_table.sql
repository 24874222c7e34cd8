-- with: fields
SELECT record_key, claim_key, texts[2] AS claim_id, integers[3] AS patient_key,
       integers[4] AS provider_key, integers[5] AS location_key, integers[6] AS payer_key,
       TRY_CAST(integers[7] AS INTEGER) AS service_date_key,
       TRY_CAST(integers[8] AS INTEGER) AS submission_date_key,
       texts[9] AS transaction_type, texts[10] AS claim_status, texts[11] AS interchange_id,
       texts[12] AS functional_group_id, amounts[13] AS total_billed_amount,
       amounts[14] AS total_allowed_amount, amounts[15] AS total_paid_amount,
       amounts[16] AS total_adjustment_amount, amounts[17] AS patient_responsibility,
       texts[18] AS claim_status_code, texts[19] AS prior_auth_number, texts[20] AS referral_number,
       TIMESTAMP '2026-01-15 00:00:00' AS created_at,
       list_count(texts[3:8]) + list_count(texts[13:17]) - list_count(integers[3:6])
           - list_count([service_date_key, submission_date_key]) - list_count(amounts[13:17])
           AS unreadable_count
FROM claim_records
