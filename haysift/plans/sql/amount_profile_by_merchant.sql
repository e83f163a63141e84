SELECT
    merchant_id, count(*) AS n_rows, avg(is_fraud) FILTER (is_fraud IN (0, 1)) AS fraud_rate,
    count(value) AS n_values, avg(value) AS mean_value, stddev_samp(value) AS std_value, min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2, quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value
FROM (SELECT *, if(isfinite(amount), amount, NULL) AS value FROM ${all_payments})
WHERE merchant_id IS NOT NULL GROUP BY merchant_id
