WITH records AS (
    SELECT txn_id, is_fraud FROM ${validated_feature_vectors} SEMI JOIN ${drop_duplicate_cards} USING (txn_id)
    WHERE reject_reason IS NULL
), classes AS (
    SELECT
        class_name, count(txn_id) AS n_before,
        if(count(txn_id) > 5, max(count(txn_id)) OVER (), count(txn_id)) AS n_after
    FROM (VALUES (0, 'Legit'), (1, 'Fraud')) AS names(is_fraud, class_name) LEFT JOIN records USING (is_fraud)
    GROUP BY class_name
)
SELECT
    class_name, n_before, n_before / nullif(sum(n_before) OVER (), 0) AS share_before,
    n_after - n_before AS n_synthetic, n_after, n_after / nullif(sum(n_after) OVER (), 0) AS share_after
FROM classes
