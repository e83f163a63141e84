WITH vectors AS (
    SELECT txn_id, is_fraud, list_value(*COLUMNS('^(time_s|v\d+|amount)')) AS vector FROM card_txns
), judged AS (
    SELECT *, CASE
        WHEN list_bool_or([x IS NULL OR isnan(x) FOR x IN vector]) THEN 'missing_feature'
        WHEN list_bool_or([isinf(x) FOR x IN vector]) THEN 'infinite_feature'
        WHEN is_fraud IS NULL OR is_fraud NOT IN (0, 1) THEN 'bad_label'
    END AS reject_reason
    FROM vectors
)
SELECT txn_id, if(reject_reason IS NULL, vector, NULL) AS features, is_fraud, reject_reason FROM judged
