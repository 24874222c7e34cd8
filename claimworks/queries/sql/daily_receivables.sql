-- with: days, receivable
WITH spans AS (
    SELECT *, (SELECT min(payment_date) FROM payments p WHERE p.claim_key = r.claim_key) AS closed
    FROM receivable r
),
daily AS (
    SELECT payers.payer_key, day, billed, day - submitted < 90 AS recent,
           claim_key IS NOT NULL AND (closed IS NULL OR closed > day) AS is_open
    FROM (payers JOIN days ON true)
    LEFT JOIN spans ON spans.payer_key = payers.payer_key AND submitted <= day
)
SELECT payer_key, day AS balance_date, count(*) FILTER (is_open) AS open_claims,
       sum(if(is_open, billed, 0)) AS open_billed,
       90 * open_billed / nullif(sum(if(recent, billed, 0)), 0) AS days_in_receivables
FROM daily
GROUP BY payer_key, day
