WITH scored AS (SELECT run_id AS subject, label, prediction FROM ${default_predictions})
SELECT subject AS run_id, n_rows, accuracy, fraud_precision, fraud_recall, f1, hard_ap, kappa FROM ${decision_metrics}
