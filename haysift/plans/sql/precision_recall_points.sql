WITH rises AS (
    SELECT * FROM ${roc_points} QUALIFY tp > lag(tp) OVER (PARTITION BY run_id ORDER BY point_no)
)
SELECT
    run_id, row_number() OVER (PARTITION BY run_id ORDER BY cutoff DESC) AS point_no, cutoff,
    tp + fp AS n_flagged, tp, tp / (tp + fp) AS fraud_precision, tpr AS fraud_recall
FROM rises
