-- with: distinct_facts
WITH counted AS (
    SELECT payer_key, code_key, code, count(*) AS line_count,
           count(*) FILTER (claim_status = 'Denied') AS denied_lines,
           coalesce(sum(charge_amount) FILTER (claim_status = 'Denied'), 0) AS denied_charges
    FROM lines
    JOIN claims USING (claim_key)
    JOIN payers USING (payer_key)
    JOIN medical_codes ON code_key = procedure_code_key
    WHERE claim_status IN ('Paid', 'Partial Pay', 'Denied')
    GROUP BY ALL
)
SELECT payer_key,
       row_number() OVER (PARTITION BY payer_key ORDER BY denied_charges DESC, code_key)
           AS charge_rank,
       code AS procedure_code, line_count, denied_lines, denied_charges
FROM counted
WHERE denied_lines > 0
QUALIFY charge_rank <= 10
