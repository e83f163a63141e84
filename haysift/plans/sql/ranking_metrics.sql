-- ROC AUC and average precision per subject, from a table scored(subject, label, score).
WITH placed AS (
    SELECT
        subject, label,
        avg(label) OVER (PARTITION BY subject ORDER BY score DESC) AS share_at_or_above,
        sum(1 - label) OVER (PARTITION BY subject ORDER BY score)
            - sum(1 - label) OVER (PARTITION BY subject, score) / 2 AS legits_beaten
    FROM scored
)
SELECT
    subject, count(*) FILTER (label = 1) AS n_fraud, count(*) FILTER (label = 0) AS n_legit,
    avg(legits_beaten) FILTER (label = 1) / nullif(n_legit, 0) AS roc_auc,
    coalesce(avg(share_at_or_above) FILTER (label = 1), 0) AS avg_precision
FROM placed GROUP BY subject
