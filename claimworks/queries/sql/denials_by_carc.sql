-- with: distinct_facts
SELECT carc, denial_category, count(*) AS denial_count, sum(billed_amount) AS billed_at_denial
FROM remits
WHERE paid_amount = 0 OR denial_category IS NOT NULL
GROUP BY ALL
