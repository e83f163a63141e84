SELECT txn_id, is_fraud, avg(neighbour_is_fraud) AS score, (avg(neighbour_is_fraud) > 0.5)::INTEGER AS prediction
FROM ${nearest_training_payments} JOIN payments_test USING (txn_id)
GROUP BY txn_id, is_fraud
