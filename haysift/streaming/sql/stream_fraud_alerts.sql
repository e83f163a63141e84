SELECT model_id, txn_id, merchant_id, amount, score
FROM ${score_with_stored_models} JOIN payments_test USING (txn_id)
WHERE tuned_prediction = 1
