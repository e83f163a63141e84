SELECT * FROM ${all_payments}
WHERE isfinite(amount) AND hour_of_day IS NOT NULL AND day_of_week IS NOT NULL
