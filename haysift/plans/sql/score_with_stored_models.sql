WITH margins AS (
    SELECT model_id, txn_id, is_margin, cutoff, intercept + coalesce(list_sum([
        term.weight * (CASE
            WHEN term.feature = 'amount' THEN amount
            WHEN term.feature = 'hour_of_day' THEN hour_of_day
            WHEN term.feature = 'day_of_week' THEN day_of_week
            WHEN starts_with(term.feature, 'merchant_category_')
                THEN (term.feature IS NOT DISTINCT FROM 'merchant_category_' || merchant_category)::DOUBLE
        END - term.center) / if(term.spread = 0, 1, term.spread)
        FOR term IN terms IF isfinite(term.weight) AND isfinite(term.center) AND isfinite(term.spread)
    ]), 0) AS margin
    FROM stored_models, ${scorable_payments}
    WHERE table_name = 'payments_test'
)
SELECT
    model_id, txn_id, margin, if(is_margin, margin, 1 / (1 + exp(-margin))) AS score,
    (margin > 0)::INTEGER AS prediction, coalesce(score >= cutoff, margin > 0)::INTEGER AS tuned_prediction
FROM margins
