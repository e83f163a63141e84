-- The scorable payments as vectors, encoded and standardised by the trainable training payments.
WITH learned AS (
    SELECT coalesce(list_sort(list_distinct(list(merchant_category))), []) AS levels FROM ${training_payments}
), vectors AS (
    SELECT table_name, txn_id, is_fraud, [amount, hour_of_day, day_of_week]
        || [(level IS NOT DISTINCT FROM merchant_category)::DOUBLE FOR level IN levels] AS vector
    FROM ${scorable_payments}, learned
), cells AS (
    SELECT * EXCLUDE (vector), generate_subscripts(vector, 1) AS place, unnest(vector) AS value FROM vectors
), moments AS (
    SELECT place, avg(value) AS center, coalesce(nullif(stddev_pop(value), 0), 1) AS spread
    FROM cells WHERE table_name = 'payments_train' AND is_fraud IN (0, 1) GROUP BY place
)
SELECT table_name, txn_id, is_fraud, list((value - center) / spread ORDER BY place) AS features
FROM cells JOIN moments USING (place) GROUP BY ALL
