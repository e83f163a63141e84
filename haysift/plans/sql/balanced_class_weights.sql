SELECT
    txn_id, is_fraud,
    count(*) OVER () / (count(DISTINCT is_fraud) OVER () * count(*) OVER (PARTITION BY is_fraud)) AS row_weight
FROM payments_train WHERE is_fraud IN (0, 1)
