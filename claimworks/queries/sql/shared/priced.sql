priced AS (
    SELECT encounter_key,
           CAST(line_number AS INTEGER) AS line_number,
           coalesce(m.base_charge, 150.00) AS base_charge,
           m.base_charge IS NULL AS is_default_price,
           CAST(coalesce(service.units, 1) AS SMALLINT) AS units,
           round_even(
               coalesce(m.base_charge, 150.00)::DECIMAL(22, 2) * coalesce(service.units, 1)
                   * coalesce(service.charge_factor, 1),
               2
           )::DECIMAL(22, 2) AS charge_amount
    FROM services LEFT JOIN medical_codes m ON m.code = service.procedure_code
),
totalled AS (
    SELECT encounter_key,
           count(line_number) AS line_count,
           sum(charge_amount)::DECIMAL(22, 2) AS total_billed_amount
    FROM visits LEFT JOIN priced USING (encounter_key)
    GROUP BY encounter_key
)
