days AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
           CAST(d AS DATE) AS day,
           CAST(date_trunc('month', d) AS DATE) AS month_start,
           CAST(strftime(d, '%Y%m') AS INTEGER) AS month_key
    FROM generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS series(d)
)
