visits AS (SELECT DISTINCT * FROM encounters),
services AS (
    SELECT encounter_key, generate_subscripts(services, 1) AS line_number,
           unnest(services) AS service
    FROM visits
)
