SELECT DISTINCT * EXCLUDE (txn_id, merchant_id) FROM ${card_records}
