-- One row per card transaction and data column.
SELECT txn_id, column_name, raw, if(isfinite(raw), raw, NULL) AS value
FROM (SELECT txn_id, COLUMNS(* EXCLUDE (txn_id, merchant_id))::DOUBLE FROM card_txns)
UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (txn_id))))
