SELECT
    table_name, row_number() OVER (PARTITION BY table_name ORDER BY txn_id)::INTEGER AS row_no,
    * EXCLUDE (table_name, merchant_id)
FROM ${all_payments}
QUALIFY row_no <= 5
