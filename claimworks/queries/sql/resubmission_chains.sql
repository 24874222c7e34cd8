-- with: days, distinct_facts
WITH links AS (
    SELECT claim_key, arg_max(replaced_claim_key, replacement_key) AS parent
    FROM claim_replacements
    WHERE claim_key <> replaced_claim_key AND claim_key IN (SELECT claim_key FROM claims)
      AND replaced_claim_key IN (SELECT claim_key FROM claims)
    GROUP BY claim_key
),
members AS (
    WITH RECURSIVE walk(first_claim_key, claim_key, depth) AS (
        SELECT claim_key, claim_key, 0 FROM claims ANTI JOIN links USING (claim_key)
        UNION ALL
        SELECT first_claim_key, links.claim_key, depth + 1
        FROM walk JOIN links ON parent = walk.claim_key
    )
    SELECT *, row_number() OVER (PARTITION BY first_claim_key ORDER BY depth DESC, claim_key DESC) = 1
               AS is_final
    FROM walk
),
cash AS (
    SELECT claim_key, sum(paid_amount) AS paid, min(payment_date) FILTER (paid_amount > 0) AS paid_on
    FROM remits GROUP BY claim_key
)
SELECT first_claim_key, max(claim_key) FILTER (is_final) AS final_claim_key,
       count(*) AS attempt_count,
       count(*) FILTER (claim_status IN ('Denied', '999 Rejected', '277CA Rejected')) AS refused_count,
       max(claim_status) FILTER (is_final) AS final_status,
       max(total_billed_amount) FILTER (is_final) AS final_billed,
       coalesce(sum(paid), 0) AS net_paid,
       max(day) FILTER (is_final) - max(day) FILTER (depth = 0) AS days_to_final,
       CASE WHEN year(min(paid_on)) IN (2024, 2025)
            THEN min(paid_on) - max(day) FILTER (depth = 0) END AS days_to_cash
FROM members JOIN claims USING (claim_key) LEFT JOIN cash USING (claim_key)
LEFT JOIN days ON date_key = submission_date_key
GROUP BY first_claim_key HAVING refused_count > 0
