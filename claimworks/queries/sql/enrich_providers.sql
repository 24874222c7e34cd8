SELECT provider_key, provider_npi, first_name, last_name, specialty, provider_type, location_key,
       if(provider_type = 'MD', dea_number, NULL) AS dea_number, locations.tax_id
FROM providers LEFT JOIN locations USING (location_key)
