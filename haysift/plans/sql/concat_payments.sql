SELECT row_number() OVER (ORDER BY table_name = 'payments_test', txn_id) - 1 AS row_no, * EXCLUDE (merchant_id)
FROM ${all_payments}
