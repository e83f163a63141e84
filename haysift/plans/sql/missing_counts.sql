WITH cells AS (
    SELECT * FROM (
        SELECT table_name, amount IS NULL OR isnan(amount) AS amount, hour_of_day IS NULL AS hour_of_day,
            day_of_week IS NULL AS day_of_week, merchant_category IS NULL AS merchant_category,
            is_fraud IS NULL AS is_fraud
        FROM ${all_payments}
    ) UNPIVOT (is_missing FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
    UNION ALL
    SELECT 'card_txns', column_name, raw IS NULL OR isnan(raw) FROM ${card_values}
)
SELECT table_name, column_name, count(*) FILTER (is_missing) AS n_missing, count(*) FILTER (NOT is_missing) AS n_present
FROM cells GROUP BY ALL
