-- with: days, distinct_facts
WITH served AS (FROM claims JOIN days ON date_key = service_date_key),
triangle AS (
    SELECT month_start AS service_month, sum(coalesce(total_billed_amount, 0)) AS billed,
           unnest(generate_series(0, date_diff('month', month_start, DATE '2025-12-01')))
               AS lag_months
    FROM served
    GROUP BY month_start
),
cash AS (
    SELECT month_start AS service_month, paid_amount AS paid,
           date_diff('month', month_start, date_trunc('month', payment_date)) AS lag
    FROM remits JOIN served USING (claim_key)
)
SELECT service_month, lag_months,
       coalesce(sum(paid) FILTER (lag = lag_months), 0) AS paid_amount,
       coalesce(sum(paid) FILTER (lag BETWEEN 0 AND lag_months), 0) AS cumulative_paid,
       cumulative_paid / nullif(billed, 0) AS collected_share
FROM triangle LEFT JOIN cash USING (service_month)
GROUP BY service_month, lag_months, billed
