SELECT
    floor(time_s / 3600)::BIGINT AS hour_no, count(*) AS n_rows,
    count(*) FILTER (is_fraud = 0) AS n_legit, count(*) FILTER (is_fraud = 1) AS n_fraud,
    avg(is_fraud) FILTER (is_fraud IN (0, 1)) AS fraud_rate
FROM card_txns WHERE isfinite(time_s) GROUP BY hour_no
