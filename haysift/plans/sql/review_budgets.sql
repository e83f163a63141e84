WITH points AS (
    SELECT *, max(tp + fp) OVER (PARTITION BY run_id) AS n_rows, unnest([1, 10, 50, 100]) AS per_thousand
    FROM ${roc_points}
)
SELECT
    run_id, per_thousand, cutoff, tp + fp AS n_flagged, tp,
    tp / nullif(tp + fp, 0) AS fraud_precision, tpr AS fraud_recall
FROM points
WHERE 1000 * (tp + fp) <= per_thousand * n_rows
QUALIFY point_no = max(point_no) OVER (PARTITION BY run_id, per_thousand)
