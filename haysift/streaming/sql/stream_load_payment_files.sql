SELECT
    file_id,
    file_id NOT IN (
        SELECT file_id FROM ${file_lines} WHERE header = 'amount,hour,day_of_week,merchant_category,is_fraud'
    ) AS is_rejected,
    count(*) FILTER (is_accepted) AS n_accepted,
    count(*) FILTER (NOT is_accepted) AS n_rejected,
    count(*) FILTER (is_accepted AND is_fraud = 1) AS n_fraud
FROM payment_files LEFT JOIN ${checked_payment_lines} USING (file_id)
GROUP BY file_id
