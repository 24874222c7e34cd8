-- with: distinct_facts
WITH buckets(aging_bucket, low, high) AS (
    VALUES ('0-30 days', -32768, 30), ('31-60 days', 31, 60), ('61-90 days', 61, 90),
           ('91-120 days', 91, 120), ('120+ days', 121, 32767)
)
SELECT aging_bucket, count(*) AS payment_count, sum(paid_amount) AS total_paid
FROM remits JOIN buckets ON days_to_payment BETWEEN low AND high
GROUP BY ALL
