WITH learned AS (
    SELECT coalesce(list_sort(list_distinct(list(merchant_category))), []) AS levels FROM payments_train
)
SELECT
    table_name, txn_id,
    [(level IS NOT DISTINCT FROM merchant_category)::INTEGER FOR level IN levels] AS indicators,
    if(list_contains(levels, merchant_category), 'merchant_category_' || merchant_category, NULL) AS indicator_name
FROM ${all_payments}, learned
