-- Card transactions with one spelling for equal values: null for NaN and 0.0 for -0.0.
SELECT
    txn_id, merchant_id,
    CASE WHEN NOT isnan(COLUMNS('^(time_s|v\d+|amount)')) THEN COLUMNS('^(time_s|v\d+|amount)') + 0.0::DOUBLE END,
    is_fraud
FROM card_txns
