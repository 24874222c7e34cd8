-- with: distinct_facts
WITH booked AS (
    SELECT date_trunc('month', payment_date)::DATE AS payment_month, payer_key,
           coalesce(paid_amount, 0) AS paid, received_at::DATE > last_day(payment_date) AS late
    FROM remits LEFT JOIN claims USING (claim_key)
    WHERE payment_date IS NOT NULL
)
SELECT payment_month, payer_key, sum(if(late, 0, paid)) AS closed_paid,
       sum(if(late, paid, 0)) AS late_paid, sum(paid) AS restated_paid,
       count(*) FILTER (late) AS late_count
FROM booked
GROUP BY ALL
