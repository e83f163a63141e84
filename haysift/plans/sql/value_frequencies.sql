WITH counts AS (
    SELECT column_name, value_text, count(*) AS n_rows
    FROM (SELECT COLUMNS(* EXCLUDE (txn_id, amount))::VARCHAR FROM payments_train)
    UNPIVOT (value_text FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT
    *, n_rows / sum(n_rows) OVER (PARTITION BY column_name) AS value_share,
    row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value_text) AS frequency_rank
FROM counts
