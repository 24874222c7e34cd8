-- with: distinct_facts
WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY claim_key ORDER BY payment_date, payment_key) AS place
    FROM remits
    WHERE claim_key IS NOT NULL AND payment_date IS NOT NULL
),
followed AS (
    SELECT d.denial_category, coalesce(sum(later.paid_amount), 0) AS regained,
           min(later.payment_date) FILTER (later.paid_amount > 0) - d.payment_date AS waited
    FROM ordered d LEFT JOIN ordered later ON later.claim_key = d.claim_key AND later.place > 1
    WHERE d.place = 1 AND d.denial_category IS NOT NULL
    GROUP BY d.claim_key, d.denial_category, d.payment_date
)
SELECT denial_category, count(*) AS denied_claims,
       count(*) FILTER (regained > 0) AS recovered_claims,
       sum(greatest(regained, 0)) AS recovered_amount,
       recovered_claims / denied_claims AS recovery_rate,
       avg(waited) FILTER (regained > 0) AS avg_days_to_recovery
FROM followed
GROUP BY denial_category
