-- with: days, distinct_facts
WITH facts(table_name, claim_key, amount) AS (
    SELECT 'claims', claim_key, total_billed_amount FROM claims
    UNION ALL SELECT 'claim_lines', claim_key, charge_amount FROM lines
    UNION ALL SELECT 'acknowledgments', claim_key, NULL FROM acks
    UNION ALL SELECT 'payments', claim_key, paid_amount FROM remits
)
SELECT table_name, month_key AS service_month, count(*) AS row_count, sum(amount) AS amount
FROM facts LEFT JOIN claims USING (claim_key) LEFT JOIN days ON date_key = service_date_key
GROUP BY ALL
