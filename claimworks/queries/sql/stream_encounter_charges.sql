-- with: visits, priced
SELECT provider_key, date_trunc('month', service_date)::DATE AS service_month,
       count(DISTINCT encounter_key) AS encounter_count, count(*) AS line_count,
       sum(charge_amount) AS total_charges
FROM priced JOIN visits USING (encounter_key)
GROUP BY ALL
