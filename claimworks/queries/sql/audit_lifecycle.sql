-- with: days, distinct_facts
WITH answers(claim_key, kind, status, day) AS (
    SELECT claim_key, 'ack ' || transaction_type, status, acknowledgment_date FROM acks
    UNION ALL SELECT claim_key, 'remittance', NULL, payment_date FROM remits
),
history AS (
    SELECT claim_key, claim_status, served.day AS served_on, sent.day AS sent_on,
           count(*) FILTER (kind = 'ack 999') AS syntax_acks,
           count(*) FILTER (kind = 'ack 999' AND status = 'Rejected') AS syntax_rejections,
           count(*) FILTER (kind = 'ack 277CA') AS content_acks,
           count(*) FILTER (kind = 'remittance') AS remittances,
           min(answers.day) AS answered_on
    FROM claims
    LEFT JOIN answers USING (claim_key)
    LEFT JOIN days served ON served.date_key = service_date_key
    LEFT JOIN days sent ON sent.date_key = submission_date_key
    GROUP BY ALL
)
SELECT claim_key, 'ack999_count' AS rule_name, syntax_acks AS observed
FROM history WHERE syntax_acks <> 1
UNION ALL
SELECT claim_key, 'ack277_count', content_acks
FROM history WHERE content_acks <> if(syntax_rejections > 0, 0, 1)
UNION ALL
SELECT claim_key, 'remittance_count', remittances
FROM history WHERE remittances <> if(claim_status IN ('Paid', 'Partial Pay', 'Denied'), 1, 0)
UNION ALL
SELECT claim_key, 'submitted_before_service', served_on - sent_on
FROM history WHERE sent_on < served_on
UNION ALL
SELECT claim_key, 'answered_before_submission', sent_on - answered_on
FROM history WHERE answered_on < sent_on
