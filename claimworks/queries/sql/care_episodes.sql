-- with: days
WITH gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY patient_key ORDER BY day, claim_key) AS gap
    FROM claims JOIN days ON date_key = service_date_key
    WHERE patient_key IS NOT NULL
),
numbered AS (
    SELECT *,
           count(*) FILTER (gap IS NULL OR gap > 30)
               OVER (PARTITION BY patient_key ORDER BY day, claim_key) AS episode_number
    FROM gaps
)
SELECT patient_key, episode_number, min(day) AS start_date, max(day) AS end_date,
       count(*) AS claim_count, count(DISTINCT provider_key) AS provider_count,
       sum(coalesce(total_billed_amount, 0)) AS total_billed,
       sum(coalesce(total_paid_amount, 0)) AS total_paid
FROM numbered
GROUP BY ALL
