-- with: days, distinct_facts
WITH worked AS (
    SELECT provider_key, month_start AS service_month, specialty,
           count(DISTINCT claim_key) AS claim_count, count(DISTINCT patient_key) AS patient_count,
           sum(coalesce(units, 1) * coalesce(rvu, 0)) AS total_rvu
    FROM lines
    JOIN claims USING (claim_key)
    JOIN providers USING (provider_key)
    JOIN days ON date_key = claims.service_date_key
    LEFT JOIN medical_codes ON code_key = procedure_code_key
    GROUP BY ALL
)
SELECT *,
       rank() OVER (PARTITION BY specialty, service_month ORDER BY total_rvu DESC) AS specialty_rank
FROM worked
