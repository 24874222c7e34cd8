-- with: distinct_facts
SELECT avg(days_to_payment) AS avg_days_to_payment,
       min(days_to_payment) AS min_days, max(days_to_payment) AS max_days,
       quantile_cont(days_to_payment, 0.5) AS median_days,
       quantile_cont(days_to_payment, 0.9) AS p90_days
FROM remits
