WITH records AS (
    SELECT table_name, count(*) AS n_copies FROM ${all_payments}
    GROUP BY table_name, if(isnan(amount), NULL, amount), hour_of_day, day_of_week, merchant_category, is_fraud
    UNION ALL
    SELECT 'card_txns', n_copies FROM ${drop_duplicate_cards}
)
SELECT
    table_name, coalesce(sum(n_copies), 0)::BIGINT AS n_rows, count(n_copies) AS n_distinct,
    n_rows - n_distinct AS n_duplicates
FROM (VALUES ('payments_train'), ('payments_test'), ('card_txns')) AS tables(table_name)
LEFT JOIN records USING (table_name)
GROUP BY table_name
