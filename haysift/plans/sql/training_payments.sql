SELECT * FROM ${scorable_payments} WHERE table_name = 'payments_train' AND is_fraud IN (0, 1)
