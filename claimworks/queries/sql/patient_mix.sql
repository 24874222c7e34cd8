WITH described AS (
    SELECT payer_type, gender, state, DATE '2026-01-01' - date_of_birth AS age
    FROM patients LEFT JOIN payers ON payer_key = primary_payer_key
),
listed(attribute, attribute_value) AS (
    SELECT 'payer_type', payer_type FROM described
    UNION ALL SELECT 'gender', gender FROM described
    UNION ALL SELECT 'state', state FROM described
    UNION ALL
    SELECT 'age_band',
           CASE WHEN age IS NULL OR age < 0 THEN NULL
                WHEN age < 6570 THEN 'under 18'
                WHEN age < 23725 THEN '18-64'
                ELSE '65+' END
    FROM described
)
SELECT attribute, attribute_value, count(*) AS patient_count,
       100 * count(*) / (SELECT count(*) FROM patients) AS pct_of_total
FROM listed
GROUP BY ALL
