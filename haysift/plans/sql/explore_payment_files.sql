WITH records AS (
    SELECT file_role, amount, hour_of_day AS "hour", day_of_week, merchant_category, is_fraud
    FROM ${load_payment_files}
), sizes AS (
    SELECT
        file_role, count(*) AS n_rows, count(*) - count(DISTINCT records) AS n_duplicates,
        count(*) FILTER (is_fraud = 0) AS n_legit, count(*) FILTER (is_fraud = 1) AS n_fraud
    FROM records GROUP BY file_role
), cells AS (
    SELECT file_role, column_name, cell, if(column_name = 'merchant_category', NULL, cell)::DOUBLE AS value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM records)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (file_role))))
)
SELECT
    file_role, column_name, n_rows, n_duplicates, n_legit, n_fraud, count(*) - count(cell) AS n_missing,
    avg(value) AS mean_value, stddev_samp(value) AS std_value, min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2, quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value
FROM cells JOIN sizes USING (file_role)
GROUP BY ALL
