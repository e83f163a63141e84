WITH pooled AS (SELECT *, count(*) OVER () AS n FROM ${all_payments})
SELECT
    CASE is_fraud WHEN 0 THEN 'Legit' WHEN 1 THEN 'Fraud' ELSE 'Other' END AS class_name,
    count(*) AS n_rows,
    count(*) / n AS class_share,
    avg(amount) FILTER (isfinite(amount)) AS mean_amount,
    count(DISTINCT nullif(merchant_category, '')) AS n_categories,
    round(0.8 * n)::BIGINT AS train_rows,
    n - round(0.8 * n)::BIGINT AS test_rows
FROM pooled GROUP BY class_name, n
