-- Each field of each raw record three times: as text, as an integer and as an amount.
fields AS (
    SELECT record_key, extract_name, exported_at, texts,
           [if(regexp_full_match(t, '-?[0-9]+'), TRY_CAST(t AS BIGINT), NULL)
            FOR t IN texts] AS integers,
           [if(regexp_full_match(t, '-?[0-9]{1,10}(\.[0-9]{1,2})?'),
               TRY_CAST(t AS DECIMAL(12, 2)), NULL)
            FOR t IN texts] AS amounts
    FROM (
        SELECT *,
               [nullif(nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), ''), 'NaN')
                FOR f IN regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS texts
        FROM extract_records
    )
),
claim_records AS (
    SELECT *, integers[1] AS claim_key
    FROM fields
    WHERE extract_name = 'claims' AND len(texts) = 20 AND integers[1] IS NOT NULL
),
patient_records AS (
    SELECT *, integers[1] AS patient_key
    FROM fields
    WHERE extract_name = 'patients' AND len(texts) = 13 AND integers[1] IS NOT NULL
)
