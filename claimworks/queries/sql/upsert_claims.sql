-- with: fields
WITH winners AS (
    FROM claim_records
    QUALIFY 1 = row_number() OVER (
        PARTITION BY claim_key ORDER BY exported_at DESC, record_key DESC
    )
)
SELECT claim_key,
       if(claim_key IN (SELECT claim_key FROM claims), 'updated', 'inserted') AS merge_action,
       record_key, texts[2] AS claim_id, integers[6] AS payer_key, texts[10] AS claim_status,
       amounts[13] AS total_billed_amount, amounts[15] AS total_paid_amount
FROM winners
UNION ALL
SELECT claim_key, 'kept', NULL, claim_id, payer_key, claim_status, total_billed_amount,
       total_paid_amount
FROM claims ANTI JOIN winners USING (claim_key)
