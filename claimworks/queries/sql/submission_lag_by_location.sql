-- with: days
WITH timed AS (
    SELECT location_key, total_billed_amount, sent.day - served.day AS lag,
           CASE claim_status WHEN 'Denied' THEN 1 WHEN 'Paid' THEN 0 WHEN 'Partial Pay' THEN 0 END
               AS denied
    FROM claims
    JOIN days served ON served.date_key = service_date_key
    JOIN days sent ON sent.date_key = submission_date_key AND sent.day >= served.day
)
SELECT location_key, location_name, count(*) AS claim_count, avg(lag) AS avg_lag_days,
       count(*) FILTER (lag > 7) AS late_claims,
       coalesce(sum(total_billed_amount) FILTER (lag > 7), 0) AS late_billed,
       avg(denied) FILTER (lag <= 7) AS prompt_denial_rate,
       avg(denied) FILTER (lag > 7) AS late_denial_rate
FROM timed JOIN locations USING (location_key)
GROUP BY ALL
