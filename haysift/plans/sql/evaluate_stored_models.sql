WITH scored AS (
    SELECT model_id AS subject, is_fraud AS label, margin AS score, prediction
    FROM ${score_with_stored_models} JOIN payments_test USING (txn_id) WHERE is_fraud IN (0, 1)
)
SELECT subject AS model_id, tp, fp, fn, tn, f1, hard_ap, avg_precision, roc_auc
FROM ${decision_metrics} JOIN ${ranking_metrics} USING (subject)
