WITH scored AS (
    SELECT {run_id: run_id, fold: fold} AS subject, label, score, prediction FROM ${default_predictions}
), folds AS (
    SELECT * FROM ${decision_metrics} JOIN ${ranking_metrics} USING (subject)
)
SELECT
    run_id, count(f1)::INTEGER AS n_folds, avg(roc_auc) AS mean_roc_auc, avg(avg_precision) AS mean_ap,
    avg(f1) AS mean_f1
FROM model_runs LEFT JOIN folds ON run_id = subject.run_id GROUP BY run_id
