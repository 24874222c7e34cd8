-- with: days
WITH monthly AS (
    SELECT payer_key, month_start AS service_month, count(*) AS adjudicated_claims,
           count(*) FILTER (claim_status = 'Denied') AS denied_claims
    FROM claims JOIN payers USING (payer_key) JOIN days ON date_key = service_date_key
    WHERE claim_status IN ('Paid', 'Partial Pay', 'Denied')
    GROUP BY ALL
)
SELECT *, denied_claims / adjudicated_claims AS denial_rate,
       (SELECT sum(e.denied_claims) / sum(e.adjudicated_claims) FROM monthly e
        WHERE e.payer_key = m.payer_key
          AND date_diff('month', e.service_month, m.service_month) BETWEEN 0 AND 2)
           AS rolling_denial_rate,
       (SELECT e.denied_claims / e.adjudicated_claims FROM monthly e
        WHERE e.payer_key = m.payer_key AND e.service_month + INTERVAL 1 YEAR = m.service_month)
           AS prior_year_denial_rate
FROM monthly m
