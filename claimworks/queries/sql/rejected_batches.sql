WITH rejections AS (
    SELECT claim_key, interchange_id, min(rejection_reason_code) AS reason
    FROM claims JOIN acknowledgments a USING (claim_key)
    WHERE a.transaction_type = '999' AND status = 'Rejected'
    GROUP BY ALL
),
batches AS (
    SELECT c.interchange_id, count(*) AS claim_count, count(r.claim_key) AS rejected_claims
    FROM claims c LEFT JOIN rejections r ON r.claim_key = c.claim_key
    GROUP BY ALL
)
SELECT *,
       (SELECT reason FROM rejections r
        WHERE r.interchange_id = b.interchange_id AND reason IS NOT NULL
        GROUP BY reason ORDER BY count(*) DESC, reason LIMIT 1) AS main_reason,
       rejected_claims / claim_count AS rejection_rate
FROM batches b
WHERE interchange_id IS NOT NULL AND rejected_claims >= 3 AND rejected_claims * 2 > claim_count
