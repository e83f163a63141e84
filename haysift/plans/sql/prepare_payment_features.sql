SELECT txn_id, is_fraud, features FROM ${scaled_payments} WHERE table_name = 'payments_test'
