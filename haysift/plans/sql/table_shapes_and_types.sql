WITH sizes AS (
    SELECT 'payments_train' AS table_name, count(*) AS n_rows FROM payments_train
    UNION ALL SELECT 'payments_test', count(*) FROM payments_test
    UNION ALL SELECT 'card_txns', count(*) FROM card_txns
)
SELECT
    table_name, column_name,
    row_number() OVER (PARTITION BY table_name ORDER BY ordinal_position)::INTEGER AS column_no,
    CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS column_type,
    n_rows,
    count(*) OVER (PARTITION BY table_name)::INTEGER AS n_columns
FROM information_schema.columns JOIN sizes USING (table_name)
WHERE column_name NOT IN ('txn_id', 'merchant_id')
