WITH payments AS (
    SELECT false AS is_new, * FROM payments_train UNION ALL BY NAME SELECT true AS is_new, * FROM payments_later
), cells AS (
    SELECT
        is_new, unnest(['amount', 'hour_of_day', 'day_of_week', 'merchant_category']) AS column_name,
        unnest([
            if(isfinite(amount), sign(amount) * (1 + floor(4 * log10(1 + abs(amount)))), NULL)::VARCHAR,
            hour_of_day::VARCHAR, day_of_week::VARCHAR, merchant_category
        ]) AS bin
    FROM payments
), shares AS (
    SELECT
        column_name, count_if(NOT is_new) AS n_old, count_if(is_new) AS n_new,
        (n_old + 0.5::DOUBLE) / sum(n_old + 0.5::DOUBLE) OVER (PARTITION BY column_name) AS p,
        (n_new + 0.5::DOUBLE) / sum(n_new + 0.5::DOUBLE) OVER (PARTITION BY column_name) AS q
    FROM cells
    GROUP BY column_name, bin
)
SELECT
    column_name, sum(n_old)::BIGINT AS n_baseline, sum(n_new)::BIGINT AS n_batch,
    if(n_baseline > 0 AND n_batch > 0, sum((p - q) * ln(p / q)), NULL) AS stability_index,
    sum(if(n_old = 0, n_new, 0)) / nullif(n_batch, 0) AS unseen_share
FROM shares
GROUP BY column_name
