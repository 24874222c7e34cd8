SELECT sum(total_billed_amount) AS total_billed, sum(total_allowed_amount) AS total_allowed,
       sum(total_paid_amount) AS total_paid, sum(patient_responsibility) AS total_patient_resp,
       if(total_billed <> 0, total_paid / total_billed, NULL) AS collection_rate
FROM claims
