-- with: days, distinct_facts
WITH counted AS (
    SELECT payer_key, allowed_amount AS amount, year(day) = 2025 AS is_current,
           avg(allowed_amount) FILTER (year(day) = 2024)
               OVER (PARTITION BY payer_key, procedure_code_key, units) AS base_mean
    FROM lines JOIN claims c USING (claim_key) JOIN days ON date_key = c.service_date_key
    WHERE procedure_code_key IS NOT NULL AND units > 0 AND allowed_amount > 0
      AND payer_key IS NOT NULL AND claim_status IN ('Paid', 'Partial Pay')
),
totals AS (
    SELECT payer_key, sum(amount) FILTER (NOT is_current) AS base,
           sum(amount) FILTER (is_current) AS latest,
           nullif(count_if(is_current), 0) / nullif(count_if(NOT is_current), 0) AS volume_index,
           sum(coalesce(base_mean, amount)) FILTER (is_current) AS revalued
    FROM counted GROUP BY payer_key
)
SELECT payer_key, coalesce(base, 0) AS base_allowed, coalesce(latest, 0) AS current_allowed,
       volume_index, revalued / (base * volume_index) AS mix_index,
       CASE WHEN volume_index IS NOT NULL THEN latest / revalued END AS price_index
FROM totals
