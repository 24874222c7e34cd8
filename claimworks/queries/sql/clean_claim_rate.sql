-- with: distinct_facts
WITH counted AS (
    SELECT payer_key,
           EXISTS (FROM acks a WHERE a.claim_key = c.claim_key AND status = 'Rejected') AS rejected,
           (SELECT count(*) FROM remits r WHERE r.claim_key = c.claim_key) AS remittances,
           (SELECT count(denial_category) FROM remits r WHERE r.claim_key = c.claim_key) AS denials
    FROM claims c JOIN payers USING (payer_key)
)
SELECT payer_key, count(*) FILTER (rejected OR remittances > 0) AS settled_claims,
       count(*) FILTER (rejected) AS rejected_claims,
       count(*) FILTER (NOT rejected AND denials > 0) AS denied_claims,
       count(*) FILTER (NOT rejected AND denials = 0 AND remittances > 1) AS corrected_claims,
       count(*) FILTER (NOT rejected AND denials = 0 AND remittances = 1) AS clean_claims,
       clean_claims / nullif(settled_claims, 0) AS clean_claim_rate
FROM counted
GROUP BY payer_key
