WITH finite AS (
    SELECT txn_id, is_fraud, CASE WHEN isfinite(COLUMNS('^(time_s|v\d+|amount)'))
        THEN COLUMNS('^(time_s|v\d+|amount)') END AS "\1"
    FROM card_txns
)
SELECT
    txn_id,
    (COLUMNS(* EXCLUDE (txn_id, is_fraud)) - avg(COLUMNS(* EXCLUDE (txn_id, is_fraud))) OVER ())
        / coalesce(nullif(stddev_pop(COLUMNS(* EXCLUDE (txn_id, is_fraud))) OVER (), 0), 1),
    is_fraud
FROM finite
