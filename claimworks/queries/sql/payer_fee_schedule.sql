-- with: distinct_facts
SELECT payer_key, procedure_code_key, units, count(*) AS peer_count,
       min(allowed_amount) AS lowest_allowed,
       quantile_disc(allowed_amount, 0.5) AS typical_allowed,
       max(allowed_amount) AS highest_allowed
FROM lines JOIN claims USING (claim_key)
WHERE claim_status IN ('Paid', 'Partial Pay') AND payer_key IS NOT NULL
  AND procedure_code_key IS NOT NULL AND units > 0 AND allowed_amount IS NOT NULL
GROUP BY ALL
