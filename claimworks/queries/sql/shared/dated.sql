dated AS (
    SELECT *,
           DATE '2025-12-31' AS as_of,
           if(service_date + submission_lag > as_of, as_of,
              service_date + submission_lag) AS submission_date,
           if(submission_date + ack999_lag > as_of, as_of,
              submission_date + ack999_lag) AS ack999_date,
           if(submission_date + ack277_lag > as_of, as_of,
              submission_date + ack277_lag) AS ack277_date,
           if(submission_date + days_to_payment > as_of, as_of,
              submission_date + days_to_payment) AS payment_date
    FROM visits
)
