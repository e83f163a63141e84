WITH scored AS (SELECT {run_id: run_id, fold: fold} AS subject, label, score FROM ${usable_scores})
SELECT subject.run_id, subject.fold, n_fraud + n_legit AS n_rows, n_fraud, avg_precision FROM ${ranking_metrics}
