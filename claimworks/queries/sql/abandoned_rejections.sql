-- with: days, distinct_facts
WITH judged AS (
    SELECT claims.*, day AS submitted,
           coalesce(claim_status IN ('999 Rejected', '277CA Rejected'), false) AS rejected,
           patient_key IS NULL OR provider_key IS NULL OR service_date_key IS NULL AS alone
    FROM claims LEFT JOIN days ON date_key = submission_date_key
),
last_attempts AS (
    SELECT *, if(alone, 1, count(*) OVER visit) AS attempts
    FROM judged
    WINDOW visit AS (PARTITION BY patient_key, provider_key, service_date_key)
    QUALIFY if(alone, rejected,
               bool_and(rejected) OVER visit
               AND row_number() OVER (visit ORDER BY submitted DESC NULLS LAST, claim_key DESC) = 1)
)
SELECT claim_key, payer_key, claim_status, attempts,
       DATE '2025-12-31' - day AS days_since_service,
       (SELECT coalesce(sum(charge_amount), 0) FROM lines l WHERE l.claim_key = c.claim_key)
           AS charges_at_stake
FROM last_attempts c LEFT JOIN days ON date_key = c.service_date_key
