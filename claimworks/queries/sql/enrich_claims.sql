-- with: visits
SELECT encounter_key, patient_key, provider_key, primary_payer_key AS payer_key, location_key,
       specialty, payer_type, denial_rate AS expected_denial_rate,
       avg_days_to_payment AS expected_days
FROM visits
LEFT JOIN patients USING (patient_key)
LEFT JOIN providers USING (provider_key)
LEFT JOIN payers ON payers.payer_key = primary_payer_key
