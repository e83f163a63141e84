WITH scored AS (
    SELECT {run_id: run_id, merchant_category: merchant_category} AS subject, label, prediction, amount
    FROM ${default_predictions} JOIN payments_train USING (txn_id)
    WHERE dataset = 'payments' AND merchant_category IS NOT NULL
), missed AS (
    SELECT subject, avg(amount) AS mean_missed_amount
    FROM scored WHERE label = 1 AND prediction = 0 AND isfinite(amount) GROUP BY subject
)
SELECT cells.subject.run_id, cells.subject.merchant_category, tp, fp, fn, tn, mean_missed_amount
FROM ${decision_metrics} AS cells LEFT JOIN missed USING (subject)
