WITH scored AS (SELECT run_id AS subject, label, score FROM ${usable_scores})
SELECT subject AS run_id, n_fraud, n_legit, roc_auc FROM ${ranking_metrics}
