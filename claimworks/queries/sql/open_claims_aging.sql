-- with: days, receivable
WITH unanswered AS (
    SELECT *, DATE '2025-12-31' - submitted AS age
    FROM receivable
    ANTI JOIN (FROM payments WHERE payment_date <= DATE '2025-12-31') USING (claim_key)
)
SELECT payer_key,
       ['0-30 days', '31-60 days', '61-90 days', '91-120 days', '120+ days'][
           least(greatest((age + 29) // 30, 1), 5)
       ] AS aging_bucket,
       count(*) AS claim_count, sum(billed) AS open_billed, max(age) AS oldest_days
FROM unanswered
GROUP BY ALL
