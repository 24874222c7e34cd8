answered_claims AS (
    SELECT c.*,
           (SELECT sum(days_to_payment) FROM remits r WHERE r.claim_key = c.claim_key) AS day_sum,
           (SELECT count(days_to_payment) FROM remits r WHERE r.claim_key = c.claim_key) AS timed,
           (SELECT count(*) FROM acks a WHERE a.claim_key = c.claim_key) AS answers,
           (SELECT count(*) FROM acks a
            WHERE a.claim_key = c.claim_key AND status = 'Accepted') AS acceptances
    FROM claims c
)
