-- with: days
WITH counted AS (
    SELECT day AS d, count(DISTINCT encounter_key) AS encounter_count
    FROM days FULL JOIN encounters ON day = service_date
    GROUP BY day
)
SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d AS full_date, year(d) AS year,
       quarter(d) AS quarter, month(d) AS month, monthname(d) AS month_name, day(d) AS day,
       dayname(d) AS day_name, week(d) AS week_of_year, isodow(d) > 5 AS is_weekend,
       strftime(d, '%m-%d') IN ('01-01', '07-04', '12-25')
           OR month(d) = 11 AND isodow(d) = 4 AND day(d) BETWEEN 22 AND 28 AS is_holiday,
       encounter_count
FROM counted
