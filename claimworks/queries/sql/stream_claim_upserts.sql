-- with: fields
SELECT claim_key, record_key, exported_at, texts[10] AS claim_status,
       amounts[15] AS total_paid_amount, count(*) OVER (PARTITION BY claim_key) AS version_count
FROM claim_records
QUALIFY row_number() OVER (PARTITION BY claim_key ORDER BY exported_at DESC, record_key DESC) = 1
