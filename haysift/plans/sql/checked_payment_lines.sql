WITH texts AS (
    SELECT file_id, line_no, file_role, [if(field IN ('', 'NA', 'NaN'), NULL, field) FOR field IN fields] AS f
    FROM ${file_lines}
    WHERE header = 'amount,hour,day_of_week,merchant_category,is_fraud' AND line_no > 1 AND line != ''
)
SELECT
    file_id, line_no, file_role,
    try_cast(f[1] AS DOUBLE) AS amount,
    try_cast(f[2] AS INTEGER) AS hour_of_day,
    try_cast(f[3] AS INTEGER) AS day_of_week,
    f[4] AS merchant_category,
    try_cast(f[5] AS INTEGER) AS is_fraud,
    coalesce(
        len(f) = 5
        AND (f[1] IS NULL OR regexp_full_match(f[1], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(amount))
        AND (f[2] IS NULL OR regexp_full_match(f[2], '[+-]?\d+') AND hour_of_day IS NOT NULL)
        AND (f[3] IS NULL OR regexp_full_match(f[3], '[+-]?\d+') AND day_of_week IS NOT NULL)
        AND (f[5] IS NULL OR regexp_full_match(f[5], '[+-]?\d+') AND is_fraud IS NOT NULL),
        false
    ) AS is_accepted
FROM texts
