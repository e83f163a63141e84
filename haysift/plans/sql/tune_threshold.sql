WITH shared_grids AS (
    SELECT run_id, step_no::INTEGER AS step_no, if(step_no = 99, hi, lo + step_no * ((hi - lo) / 99)) AS cutoff
    FROM (SELECT run_id, min(score) AS lo, max(score) AS hi FROM ${usable_scores} GROUP BY ALL),
        range(100) AS steps(step_no)
), neighbours AS (
    SELECT
        shared.*, fold,
        max({x: own.cutoff, y: hard_ap}) FILTER (own.cutoff <= shared.cutoff) AS below,
        min({x: own.cutoff, y: hard_ap}) FILTER (own.cutoff > shared.cutoff) AS above
    FROM shared_grids AS shared JOIN ${threshold_sweep} AS own USING (run_id) GROUP BY ALL
), winners AS (
    SELECT run_id, step_no, cutoff, avg(
        coalesce(below.y + (above.y - below.y) * (cutoff - below.x) / (above.x - below.x), below.y, above.y)
    ) AS mean_hard_ap
    FROM neighbours GROUP BY run_id, step_no, cutoff
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY round(mean_hard_ap, 9) DESC, step_no) = 1
), scored AS (
    SELECT winners AS subject, label, (score >= cutoff)::INTEGER AS prediction
    FROM winners JOIN ${usable_scores} USING (run_id)
)
SELECT unnest(subject), tp, fp, fn, tn FROM ${decision_metrics}
