-- with: distinct_facts
WITH usable AS (
    SELECT rule_type AS rule_name, applies_to AS specialty, list(item) AS items
    FROM billing_rules
    WHERE rule_type = 'specialty_procedure' AND item IN (SELECT code FROM medical_codes)
       OR rule_type = 'specialty_diagnosis' AND item IN (SELECT category FROM medical_codes)
    GROUP BY ALL
),
billed(claim_line_key, claim_key, rule_name, billed_value) AS (
    SELECT claim_line_key, claim_key, 'specialty_procedure', code
    FROM lines JOIN medical_codes ON code_key = procedure_code_key
    UNION ALL
    SELECT claim_line_key, claim_key, 'specialty_diagnosis', category
    FROM lines JOIN medical_codes ON code_key = diagnosis_code_key
)
SELECT claim_line_key, rule_name, specialty, billed_value
FROM billed
JOIN claims USING (claim_key)
JOIN providers USING (provider_key)
JOIN usable USING (rule_name, specialty)
WHERE NOT list_contains(items, billed_value)
