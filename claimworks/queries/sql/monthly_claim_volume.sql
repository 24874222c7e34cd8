-- with: days
SELECT year(day) AS year, month(day) AS month, monthname(day) AS month_name, count(*) AS claim_count
FROM claims JOIN days ON date_key = service_date_key
GROUP BY ALL
