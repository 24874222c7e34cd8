-- with: distinct_facts
WITH refusals(claim_key, stage, reason) AS (
    SELECT claim_key, transaction_type, rejection_reason_code
    FROM acks
    WHERE status = 'Rejected' AND transaction_type IN ('999', '277CA')
    UNION ALL
    SELECT claim_key, 'denial', denial_category FROM remits WHERE denial_category IS NOT NULL
)
SELECT payer_type, stage, reason, count(*) AS reason_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY payer_type, stage) AS pct_of_stage
FROM refusals JOIN claims USING (claim_key) JOIN payers USING (payer_key)
GROUP BY payer_type, stage, reason
