WITH scored AS (SELECT {run_id: run_id, fold: fold} AS subject, label, prediction FROM ${default_predictions})
SELECT subject.run_id, subject.fold, tp, fp, fn, tn FROM ${decision_metrics}
