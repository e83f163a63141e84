WITH firsts AS (
    SELECT * EXCLUDE (txn_id, merchant_id), min(txn_id) AS first_id, count(*) AS n_copies
    FROM ${card_records} GROUP BY ALL
)
SELECT card_txns.*, n_copies FROM card_txns JOIN firsts ON txn_id = first_id
