-- with: distinct_facts
SELECT claim_line_key, claim_key, payer_key, procedure_code_key, allowed_amount,
       quantile_disc(allowed_amount, 0.5) OVER peers AS typical_allowed,
       count(*) OVER peers AS peer_count, typical_allowed - allowed_amount AS shortfall
FROM lines JOIN claims USING (claim_key)
WHERE claim_status IN ('Paid', 'Partial Pay') AND payer_key IS NOT NULL
  AND procedure_code_key IS NOT NULL AND units > 0 AND allowed_amount IS NOT NULL
WINDOW peers AS (PARTITION BY payer_key, procedure_code_key, units)
QUALIFY peer_count >= 5 AND typical_allowed > 0 AND allowed_amount < 0.7 * typical_allowed
