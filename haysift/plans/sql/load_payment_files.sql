SELECT * EXCLUDE (is_accepted) FROM ${checked_payment_lines} WHERE is_accepted
