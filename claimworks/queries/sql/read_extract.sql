-- with: fields
SELECT record_key, texts[1] AS patient_key, texts[2] AS patient_id, texts[3] AS first_name,
       texts[4] AS last_name, texts[5] AS date_of_birth, texts[6] AS gender,
       texts[7] AS address_line1, texts[8] AS city, texts[9] AS state, texts[10] AS zip_code,
       texts[11] AS phone, texts[12] AS insurance_member_id, texts[13] AS primary_payer_key
FROM fields
WHERE extract_name = 'patients' AND len(texts) = 13 AND texts[1] IS DISTINCT FROM 'patient_key'
