SELECT txn_id, amount, merchant_category FROM payments_train WHERE is_fraud = 1
