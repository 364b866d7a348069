SELECT DISTINCT * EXCLUDE (row_pos)
    REPLACE (@tidy(transaction_status) AS transaction_status, @tidy(transaction_type) AS transaction_type)
FROM typed_paid_transactions WHERE transaction_id IS NOT NULL AND transaction_at IS NOT NULL
