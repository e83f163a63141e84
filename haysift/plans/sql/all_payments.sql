SELECT 'payments_train' AS table_name, * FROM payments_train
UNION ALL
SELECT 'payments_test', * FROM payments_test
