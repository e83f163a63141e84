WITH scored AS (
    SELECT {run_id: run_id, scored_on: scored_at::DATE} AS subject, label, prediction FROM ${default_predictions}
)
SELECT unnest(subject), tp, fp, fn, tn, f1 FROM ${decision_metrics}
