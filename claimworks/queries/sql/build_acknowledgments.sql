-- with: visits, dated
WITH answers(
    encounter_key, outcome, code, transaction_type, acknowledgment_date, control_number
) AS (
    SELECT encounter_key, outcome, rejection_reason_code, '999', ack999_date, ack999_control_number
    FROM dated
    UNION ALL
    SELECT encounter_key, outcome, rejection_reason_code, '277CA', ack277_date,
           ack277_control_number
    FROM dated
    WHERE outcome IS DISTINCT FROM '999 Rejected'
),
judged AS (SELECT *, outcome = transaction_type || ' Rejected' AS rejects FROM answers)
SELECT encounter_key, transaction_type,
       row_number() OVER (ORDER BY encounter_key, transaction_type DESC) AS acknowledgment_key,
       acknowledgment_date, if(rejects, 'Rejected', 'Accepted') AS status,
       if(rejects, code, NULL) AS rejection_reason_code,
       (SELECT description FROM billing_rules
        WHERE rejects AND rule_type = 'rejection_reason' AND applies_to = transaction_type
          AND item = code
        ORDER BY rule_key DESC LIMIT 1) AS rejection_reason_description,
       control_number
FROM judged
