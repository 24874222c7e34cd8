receivable AS (
    SELECT claim_key, payer_key, coalesce(total_billed_amount, 0) AS billed, day AS submitted
    FROM claims JOIN payers USING (payer_key) JOIN days ON date_key = submission_date_key
    WHERE coalesce(claim_status, '') NOT IN ('999 Rejected', '277CA Rejected')
)
