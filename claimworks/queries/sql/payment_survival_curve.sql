-- with: days, receivable
WITH waits AS (
    SELECT payer_key, min(payment_date) IS NOT NULL AS was_answered,
           coalesce(min(payment_date), DATE '2025-12-31') - submitted AS waited
    FROM receivable r
    LEFT JOIN payments p
        ON p.claim_key = r.claim_key AND payment_date BETWEEN submitted AND DATE '2025-12-31'
    GROUP BY r.claim_key, payer_key, submitted
),
steps AS (
    SELECT payer_key, duration_days, count(*) AS at_risk,
           count(*) FILTER (was_answered AND waited = duration_days) AS answered
    FROM (SELECT DISTINCT payer_key, waited AS duration_days FROM waits WHERE was_answered)
    JOIN waits USING (payer_key)
    WHERE waited >= duration_days
    GROUP BY ALL
)
SELECT *,
       product(1 - answered / at_risk) OVER (PARTITION BY payer_key ORDER BY duration_days)
           AS open_share
FROM steps
