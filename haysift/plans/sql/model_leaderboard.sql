SELECT
    run_id, dataset, model_family,
    avg(avg_precision) AS mean_ap, min(avg_precision) AS worst_ap, max(avg_precision) AS best_ap,
    mean_ap * sum(n_rows) / nullif(sum(n_fraud), 0) AS lift,
    row_number() OVER (PARTITION BY dataset ORDER BY round(avg(avg_precision), 9) DESC, run_id)::INTEGER AS ap_rank
FROM ${average_precision_by_fold} JOIN model_runs USING (run_id)
GROUP BY run_id, dataset, model_family HAVING count(*) = 5
