SELECT
    dataset, model_family, run_id, candidate_no, run_settings, mean_ap,
    count(*) OVER (PARTITION BY dataset, model_family)::INTEGER AS n_candidates
FROM ${model_leaderboard} JOIN model_runs USING (run_id, dataset, model_family)
QUALIFY row_number() OVER (PARTITION BY dataset, model_family ORDER BY round(mean_ap, 9) DESC, candidate_no, run_id) = 1
