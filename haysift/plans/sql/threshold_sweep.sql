WITH grids AS (
    SELECT
        run_id, fold, step_no::INTEGER AS step_no, if(step_no = 99, hi, lo + step_no * ((hi - lo) / 99)) AS cutoff
    FROM (SELECT run_id, fold, min(score) AS lo, max(score) AS hi FROM ${usable_scores} GROUP BY ALL),
        range(100) AS steps(step_no)
), scored AS (
    SELECT grids AS subject, label, (score >= cutoff)::INTEGER AS prediction
    FROM grids JOIN ${usable_scores} USING (run_id, fold)
)
SELECT unnest(subject), tp, fp, fn, tn, f1, hard_ap FROM ${decision_metrics}
