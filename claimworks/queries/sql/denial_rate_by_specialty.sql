SELECT specialty, count(*) AS total_claims,
       count(*) FILTER (claim_status = 'Denied') AS denied_claims,
       100 * denied_claims / total_claims AS denial_pct
FROM claims JOIN providers USING (provider_key)
GROUP BY specialty
