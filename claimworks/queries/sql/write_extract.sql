SELECT patient_key,
       nullif(nullif(patient_id, ''), 'NaN') AS patient_id,
       nullif(nullif(first_name, ''), 'NaN') AS first_name,
       nullif(nullif(last_name, ''), 'NaN') AS last_name,
       date_of_birth,
       nullif(nullif(gender, ''), 'NaN') AS gender,
       nullif(nullif(address_line1, ''), 'NaN') AS address_line1,
       nullif(nullif(city, ''), 'NaN') AS city,
       nullif(nullif(state, ''), 'NaN') AS state,
       nullif(nullif(zip_code, ''), 'NaN') AS zip_code,
       nullif(nullif(phone, ''), 'NaN') AS phone,
       nullif(nullif(insurance_member_id, ''), 'NaN') AS insurance_member_id,
       primary_payer_key
FROM patients
