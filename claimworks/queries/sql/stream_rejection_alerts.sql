-- with: distinct_facts
WITH spanned AS (
    SELECT received_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS span_start, payer_key,
           acks.transaction_type, status
    FROM acks JOIN claims USING (claim_key)
    WHERE acks.transaction_type IN ('999', '277CA') AND payer_key IS NOT NULL
)
SELECT span_start, payer_key, transaction_type, count(*) AS ack_count,
       count(*) FILTER (status = 'Rejected') AS rejected_count,
       rejected_count >= 2
           AND rejected_count > ack_count * if(transaction_type = '999', 0.04, 0.10) AS is_alert
FROM spanned
GROUP BY span_start, payer_key, transaction_type
