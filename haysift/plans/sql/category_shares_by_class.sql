SELECT
    is_fraud, merchant_category, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY is_fraud) AS category_share
FROM ${all_payments}
WHERE is_fraud IN (0, 1) AND merchant_category IS NOT NULL
GROUP BY is_fraud, merchant_category
