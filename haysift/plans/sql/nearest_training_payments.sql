WITH scaled AS MATERIALIZED (
    SELECT * FROM ${scaled_payments}
), pairs AS (
    SELECT test.txn_id, train.txn_id AS id, train.is_fraud, list_distance(test.features, train.features) AS distance
    FROM scaled AS test, scaled AS train
    WHERE test.table_name = 'payments_test' AND train.table_name = 'payments_train' AND train.is_fraud IN (0, 1)
), nearest AS (
    SELECT txn_id, min({rounded: round(distance, 11), id: id, is_fraud: is_fraud, distance: distance}, 5) AS found
    FROM pairs GROUP BY txn_id
)
SELECT txn_id, neighbour_no, one.id AS neighbour_id, one.is_fraud AS neighbour_is_fraud, one.distance
FROM (SELECT txn_id, generate_subscripts(found, 1)::INTEGER AS neighbour_no, unnest(found) AS one FROM nearest)
