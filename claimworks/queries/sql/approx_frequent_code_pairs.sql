SELECT procedure_code_key, diagnosis_code_key, count(*) AS line_estimate,
       (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM claim_lines
WHERE procedure_code_key IS NOT NULL AND diagnosis_code_key IS NOT NULL
GROUP BY procedure_code_key, diagnosis_code_key
QUALIFY line_estimate * 1000 >= total_lines
