-- Confusion counts and rates per subject, from a table scored(subject, label, prediction).
WITH cells AS (
    SELECT
        subject, count(*) AS n_rows,
        count(*) FILTER (label = 1 AND prediction = 1) AS tp, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
        count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 0 AND prediction = 0) AS tn,
        avg(label) * avg(prediction) + (1 - avg(label)) * (1 - avg(prediction)) AS by_chance
    FROM scored GROUP BY subject
)
SELECT
    * EXCLUDE (by_chance),
    (tp + tn) / n_rows AS accuracy,
    tp / greatest(tp + fp, 1) AS fraud_precision,
    tp / greatest(tp + fn, 1) AS fraud_recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
    fraud_precision * fraud_recall + (1 - fraud_recall) * (tp + fn) / n_rows AS hard_ap,
    (accuracy - by_chance) / nullif(1 - by_chance, 0) AS kappa
FROM cells
