SELECT claim_status, count(*) AS claim_count,
       100 * count(*) / (SELECT count(*) FROM claims) AS pct_of_total
FROM claims
GROUP BY ALL
