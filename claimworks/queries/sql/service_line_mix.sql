-- with: distinct_facts
SELECT specialty, category AS procedure_category, count(*) AS line_count,
       count(DISTINCT claim_key) AS claim_count, sum(units)::BIGINT AS total_units,
       sum(charge_amount) AS total_charges,
       count(modifier1) / count(*) AS modifier1_rate, count(modifier2) / count(*) AS modifier2_rate
FROM lines
LEFT JOIN claims USING (claim_key)
LEFT JOIN providers USING (provider_key)
LEFT JOIN medical_codes ON code_key = procedure_code_key
GROUP BY ALL
