SELECT
    column_name AS feature, count(*) FILTER (raw IS NULL OR isnan(raw)) AS n_missing, count(value) AS n_values,
    avg(value) AS mean_value, stddev_pop(value) AS std_value, min(value) AS min_value, max(value) AS max_value
FROM ${card_values} WHERE column_name != 'is_fraud' GROUP BY column_name
