WITH scored AS (
    SELECT {run_id: run_id, merchant_id: merchant_id} AS subject, label, score
    FROM ${usable_scores} WHERE merchant_id IS NOT NULL
)
SELECT subject.run_id, subject.merchant_id, n_fraud + n_legit AS n_rows, n_fraud, roc_auc, avg_precision
FROM ${ranking_metrics}
