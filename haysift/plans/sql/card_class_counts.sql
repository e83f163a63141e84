SELECT
    is_fraud, CASE is_fraud WHEN 0 THEN 'Legit' WHEN 1 THEN 'Fraud' ELSE 'Other' END AS class_name,
    sum(n_copies)::BIGINT AS n_rows, count(*) AS n_distinct, sum(n_copies - 1)::BIGINT AS n_dropped,
    count(*) / sum(count(*)) OVER () AS distinct_share
FROM ${drop_duplicate_cards}
WHERE is_fraud IS NOT NULL GROUP BY is_fraud
