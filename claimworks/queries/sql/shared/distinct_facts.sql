lines AS (SELECT DISTINCT * FROM claim_lines),
acks AS (SELECT DISTINCT * FROM acknowledgments),
remits AS (SELECT DISTINCT * FROM payments)
