-- with: distinct_facts
SELECT check_eft_number, count(*) AS payment_count, min(payment_date) AS deposit_date,
       coalesce(sum(paid_amount), 0) AS deposit_amount,
       coalesce(sum(paid_amount) FILTER (paid_amount < 0), 0) AS reversed_amount,
       coalesce(sum(paid_amount) FILTER (claims.claim_key IS NULL), 0) AS unmatched_amount,
       greatest(count(DISTINCT payment_date), count(DISTINCT payment_method),
                count(DISTINCT payer_key)) > 1 AS is_mixed
FROM remits LEFT JOIN claims ON claims.claim_key = remits.claim_key
WHERE check_eft_number IS NOT NULL
GROUP BY ALL
