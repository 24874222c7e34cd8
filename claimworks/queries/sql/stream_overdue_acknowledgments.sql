WITH watched AS (
    SELECT claim_key, payer_key, created_at::DATE + 3 AS due_date,
           (SELECT min(received_at) FROM acknowledgments a
            WHERE a.claim_key = c.claim_key AND a.transaction_type = '999') AS first_ack_at
    FROM claims c
    WHERE created_at IS NOT NULL
)
SELECT * FROM watched WHERE first_ack_at IS NULL OR first_ack_at::DATE > due_date
