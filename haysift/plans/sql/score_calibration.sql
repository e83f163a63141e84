SELECT
    run_id, least(greatest(floor(score * 10), 0), 9)::INTEGER AS bin_no, count(*) AS n_rows,
    sum(label)::BIGINT AS n_fraud, avg(score) AS mean_score, avg(label) AS fraud_rate
FROM ${usable_scores} JOIN model_runs USING (run_id)
WHERE NOT is_margin
GROUP BY ALL
