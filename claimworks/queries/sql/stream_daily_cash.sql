-- with: distinct_facts
SELECT payment_date, payer_key, count(*) AS payment_count, count(denial_category) AS denial_count,
       sum(coalesce(paid_amount, 0)) AS total_paid,
       count(*) FILTER (received_at::DATE - payment_date > 7) AS late_count
FROM remits LEFT JOIN claims USING (claim_key)
GROUP BY ALL
