-- with: days, fields
WITH on_record AS (
    SELECT claim_key, payer_key, integers[13] AS covered_payer_key, record_key
    FROM claims JOIN days ON date_key = service_date_key JOIN patient_records USING (patient_key)
    WHERE exported_at < day + 1
    QUALIFY 1 = row_number() OVER (
        PARTITION BY claim_key ORDER BY exported_at DESC, record_key DESC
    )
)
SELECT claim_key, if(covered_payer_key IS NULL, 'no_coverage', 'other_payer') AS finding,
       payer_key, covered_payer_key, record_key
FROM on_record
WHERE (payer_key = covered_payer_key) IS NOT TRUE
