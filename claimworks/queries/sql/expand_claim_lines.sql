-- with: visits
SELECT encounter_key, line_number, service_date, specialty,
       pc.code_key AS procedure_code_key, dc.code_key AS diagnosis_code_key,
       service.units, service.charge_factor, service.modifier1, service.modifier2
FROM services
JOIN visits USING (encounter_key)
LEFT JOIN providers USING (provider_key)
LEFT JOIN medical_codes pc ON pc.code = service.procedure_code
LEFT JOIN medical_codes dc ON dc.code = service.diagnosis_code
