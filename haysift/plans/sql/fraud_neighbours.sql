WITH cells AS (
    SELECT txn_id, is_fraud, generate_subscripts(features, 1) AS place, unnest(features) AS value
    FROM ${validated_feature_vectors} SEMI JOIN ${drop_duplicate_cards} USING (txn_id)
), frauds AS (
    SELECT txn_id, place, value / coalesce(nullif(stddev_pop(value) OVER (PARTITION BY place), 0), 1) AS scaled
    FROM cells QUALIFY is_fraud = 1
), pairs AS (
    SELECT own.txn_id, other.txn_id AS neighbour_id, sqrt(sum((own.scaled - other.scaled) ** 2)) AS distance
    FROM frauds AS own JOIN frauds AS other ON own.place = other.place AND own.txn_id != other.txn_id
    GROUP BY ALL
)
SELECT
    txn_id, row_number() OVER (PARTITION BY txn_id ORDER BY round(distance, 11), neighbour_id)::INTEGER AS neighbour_no,
    neighbour_id, distance
FROM pairs QUALIFY neighbour_no <= 5
