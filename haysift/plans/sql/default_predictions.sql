SELECT *, (score > if(is_margin, 0, 0.5))::INTEGER AS prediction FROM ${usable_scores} JOIN model_runs USING (run_id)
