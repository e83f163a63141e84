SELECT DISTINCT ON (run_id, txn_id) *, is_fraud AS label FROM score_log WHERE isfinite(score) AND is_fraud IN (0, 1)
