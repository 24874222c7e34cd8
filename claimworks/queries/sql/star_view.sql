-- with: days, distinct_facts
SELECT l.claim_line_key, l.claim_key, l.charge_amount, c.claim_status, payer_name, specialty,
       location_name, patients.state AS patient_state, pc.code AS procedure_code,
       dc.category AS diagnosis_category, served.day AS service_date, sent.day AS submission_date
FROM lines l
LEFT JOIN claims c ON c.claim_key = l.claim_key
LEFT JOIN payers ON payers.payer_key = c.payer_key
LEFT JOIN providers ON providers.provider_key = c.provider_key
LEFT JOIN locations ON locations.location_key = c.location_key
LEFT JOIN patients ON patients.patient_key = c.patient_key
LEFT JOIN medical_codes pc ON pc.code_key = l.procedure_code_key
LEFT JOIN medical_codes dc ON dc.code_key = l.diagnosis_code_key
LEFT JOIN days served ON served.date_key = l.service_date_key
LEFT JOIN days sent ON sent.date_key = c.submission_date_key
