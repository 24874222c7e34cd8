-- with: distinct_facts
WITH seen AS (
    SELECT claim_key, count(payment_key) AS remittance_count,
           sum(coalesce(paid_amount, 0)) AS net_paid,
           min(received_at) AS first_seen_at, max(received_at) AS last_seen_at
    FROM (FROM acks UNION ALL BY NAME FROM remits)
    WHERE claim_key IS NOT NULL
    GROUP BY ALL
),
latest AS (
    FROM acks
    QUALIFY 1 = row_number() OVER (
        PARTITION BY claim_key, transaction_type ORDER BY received_at DESC, acknowledgment_key DESC
    )
)
SELECT seen.claim_key, a.status AS ack999_status, b.status AS ack277_status,
       remittance_count, net_paid, first_seen_at, last_seen_at
FROM seen
LEFT JOIN latest a ON a.claim_key = seen.claim_key AND a.transaction_type = '999'
LEFT JOIN latest b ON b.claim_key = seen.claim_key AND b.transaction_type = '277CA'
