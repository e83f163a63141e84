WITH classes AS (
    SELECT class_name, count(txn_id) AS n_before, max(count(txn_id)) OVER () AS n_larger
    FROM (VALUES (0, 'Legit'), (1, 'Fraud')) AS names(is_fraud, class_name)
    LEFT JOIN ${training_payments} USING (is_fraud)
    GROUP BY class_name
), grown AS (
    SELECT
        ratio::DOUBLE AS smote_ratio, class_name, n_before,
        if(n_before > 5, greatest(floor(ratio * n_larger) - n_before, 0), 0)::BIGINT AS n_synthetic
    FROM classes, (VALUES (0.2), (0.5), (1.0)) AS ratios(ratio)
)
SELECT
    *, n_before + n_synthetic AS n_after,
    n_after / nullif(sum(n_before + n_synthetic) OVER (PARTITION BY smote_ratio), 0) AS share_after
FROM grown
