SELECT count(*) AS total_claims,
       if(total_claims > 0, count(*) FILTER (claim_status = 'Denied'), NULL) AS denied_claims,
       100 * denied_claims / total_claims AS denial_pct
FROM claims
