-- with: days, distinct_facts, answered_claims
SELECT grouping(month_key, payer_category, specialty, c.location_key) AS rolled_up,
       month_key AS service_month, payer_category, specialty, c.location_key,
       sum(total_billed_amount) AS total_billed, sum(total_paid_amount) AS total_paid,
       total_paid / nullif(total_billed, 0) AS collection_rate,
       count(*) FILTER (claim_status = 'Denied') / count(*) AS denial_rate,
       sum(day_sum) / nullif(sum(timed), 0) AS avg_days_to_payment,
       sum(acceptances) / nullif(sum(answers), 0) AS first_pass_rate
FROM answered_claims c
LEFT JOIN payers USING (payer_key)
LEFT JOIN providers USING (provider_key)
LEFT JOIN days ON date_key = service_date_key
GROUP BY CUBE (month_key, payer_category, specialty, c.location_key)
HAVING count(*) > 0
