SELECT
    subset, count(txn_id) AS n_rows,
    count(*) FILTER (is_fraud = 0) AS n_legit, count(*) FILTER (is_fraud = 1) AS n_fraud,
    avg(is_fraud) FILTER (is_fraud IN (0, 1)) AS fraud_rate,
    avg(amount) FILTER (is_fraud = 0 AND isfinite(amount)) AS mean_legit_amount,
    avg(amount) FILTER (is_fraud = 1 AND isfinite(amount)) AS mean_fraud_amount
FROM (VALUES ('train'), ('test'), ('all')) AS subsets(subset)
LEFT JOIN ${all_payments} ON subset = 'all' OR table_name = 'payments_' || subset
GROUP BY subset
