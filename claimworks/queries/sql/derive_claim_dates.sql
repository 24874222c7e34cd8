-- with: visits, dated
SELECT encounter_key,
       submission_date, strftime(submission_date, '%Y%m%d')::INTEGER AS submission_date_key,
       ack999_date, strftime(ack999_date, '%Y%m%d')::INTEGER AS ack999_date_key,
       ack277_date, strftime(ack277_date, '%Y%m%d')::INTEGER AS ack277_date_key,
       payment_date, strftime(payment_date, '%Y%m%d')::INTEGER AS payment_date_key,
       as_of - submission_date AS days_since_submission
FROM dated
