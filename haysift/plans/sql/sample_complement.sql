SELECT * EXCLUDE (merchant_id) FROM payments_train ANTI JOIN score_log USING (txn_id)
