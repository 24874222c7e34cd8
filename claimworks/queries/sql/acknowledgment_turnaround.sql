-- with: days, distinct_facts
WITH numbered AS (
    SELECT *,
           count(*) FILTER (
               isodow(day) <= 5 AND strftime(day, '%m-%d') NOT IN ('01-01', '07-04', '12-25')
               AND date_key NOT IN (20241128, 20251127)
           ) OVER (ORDER BY day) AS working_day
    FROM days
)
SELECT payer_key, acks.transaction_type, count(*) AS ack_count,
       avg(answer.working_day - sent.working_day) AS avg_working_days,
       max(answer.working_day - sent.working_day) AS max_working_days,
       count(*) FILTER (answer.day - sent.day > if(acks.transaction_type = '999', 3, 10))
           AS slow_count
FROM acks
JOIN claims USING (claim_key)
JOIN payers USING (payer_key)
JOIN numbered sent ON sent.date_key = submission_date_key
JOIN numbered answer ON answer.day = acknowledgment_date
WHERE acks.transaction_type IN ('999', '277CA') AND answer.day >= sent.day
GROUP BY ALL
