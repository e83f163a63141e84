WITH points AS (
    SELECT DISTINCT
        run_id, dense_rank() OVER downwards AS point_no, score AS cutoff,
        sum(label) OVER downwards::BIGINT AS tp, sum(1 - label) OVER downwards::BIGINT AS fp
    FROM ${usable_scores}
    WINDOW downwards AS (PARTITION BY run_id ORDER BY score DESC)
)
SELECT
    *, tp / nullif(max(tp) OVER (PARTITION BY run_id), 0) AS tpr,
    fp / nullif(max(fp) OVER (PARTITION BY run_id), 0) AS fpr
FROM (SELECT * FROM points UNION SELECT run_id, 0, NULL, 0, 0 FROM points)
