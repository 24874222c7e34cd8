-- with: distinct_facts
SELECT count(*) AS total_claims,
       sum(total_billed_amount) AS total_billed, sum(total_paid_amount) AS total_paid,
       total_billed - total_paid AS total_unpaid,
       if(total_billed <> 0, total_paid / total_billed, NULL) AS collection_rate,
       count(*) FILTER (claim_status = 'Denied') AS denied_claims,
       if(total_claims > 0, 100 * denied_claims / total_claims, NULL) AS denial_pct,
       (SELECT avg(days_to_payment) FROM remits) AS avg_days_to_payment
FROM claims
