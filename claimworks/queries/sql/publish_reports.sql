-- with: days
WITH sizes(names, row_count) AS (
    SELECT ['claim_value_totals', 'denial_rate', 'payment_speed', 'kpi_summary'], 1
    UNION ALL
    SELECT ['claims_by_status'], count(DISTINCT [claim_status]) FROM claims
    UNION ALL
    SELECT ['monthly_claim_volume'], count(DISTINCT month_key)
    FROM claims JOIN days ON date_key = service_date_key
    UNION ALL
    SELECT ['claim_values_by_payer', 'denial_rate_by_payer'], count(*)
    FROM payers SEMI JOIN claims USING (payer_key)
    UNION ALL
    SELECT ['claim_values_by_provider'], count(*)
    FROM providers SEMI JOIN claims USING (provider_key)
    UNION ALL
    SELECT ['denial_rate_by_specialty'], count(DISTINCT [specialty])
    FROM providers SEMI JOIN claims USING (provider_key)
    UNION ALL
    SELECT ['denials_by_carc'], count(DISTINCT [carc, denial_category])
    FROM payments WHERE paid_amount = 0 OR denial_category IS NOT NULL
    UNION ALL
    SELECT ['payment_speed_by_payer'], count(DISTINCT payer_key)
    FROM payments JOIN claims USING (claim_key) JOIN payers USING (payer_key)
    WHERE days_to_payment IS NOT NULL
    UNION ALL
    SELECT ['payment_aging'], count(DISTINCT least(greatest(ceil(days_to_payment / 30), 1), 5))
    FROM payments WHERE days_to_payment IS NOT NULL
)
SELECT unnest(names) AS report_name, row_count FROM sizes
