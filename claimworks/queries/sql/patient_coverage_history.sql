-- with: fields
WITH versions AS (
    SELECT patient_key, exported_at, integers[13] AS payer_key, texts[12] AS insurance_member_id
    FROM patient_records
    QUALIFY record_key = max(record_key) OVER (PARTITION BY patient_key, exported_at)
),
starts AS (
    FROM versions
    WINDOW w AS (PARTITION BY patient_key ORDER BY exported_at)
    QUALIFY row_number() OVER w = 1
         OR payer_key IS DISTINCT FROM lag(payer_key) OVER w
         OR insurance_member_id IS DISTINCT FROM lag(insurance_member_id) OVER w
)
SELECT patient_key, row_number() OVER periods AS period_number, payer_key, insurance_member_id,
       exported_at AS valid_from, lead(exported_at) OVER periods AS valid_to
FROM starts
WINDOW periods AS (PARTITION BY patient_key ORDER BY exported_at)
