-- with: distinct_facts
WITH passed AS (
    SELECT claim_key, transaction_type FROM acks WHERE status = 'Accepted'
    EXCEPT
    SELECT claim_key, transaction_type FROM acks WHERE status = 'Rejected'
),
s1 AS (SELECT claim_key FROM claims),
s2 AS (FROM s1 INTERSECT SELECT claim_key FROM passed WHERE transaction_type = '999'),
s3 AS (FROM s2 INTERSECT SELECT claim_key FROM passed WHERE transaction_type = '277CA'),
s4 AS (FROM s3 INTERSECT SELECT claim_key FROM remits),
s5 AS (FROM s4 INTERSECT SELECT claim_key FROM remits GROUP BY 1 HAVING sum(paid_amount) > 0),
stages(stage_number, stage, claim_count) AS (
    SELECT 1, 'submitted', count(*) FROM s1
    UNION ALL SELECT 2, '999 accepted', count(*) FROM s2
    UNION ALL SELECT 3, '277CA accepted', count(*) FROM s3
    UNION ALL SELECT 4, 'adjudicated', count(*) FROM s4
    UNION ALL SELECT 5, 'paid', count(*) FROM s5
)
SELECT *,
       100 * claim_count / nullif(lag(claim_count) OVER (ORDER BY stage_number), 0)
           AS pct_of_previous
FROM stages
