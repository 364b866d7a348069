SELECT coalesce(strftime(transaction_at, '%Y-%m-%d'), 'unknown') AS event_day, column_name, count(*) AS total_rows,
    count(*) - count(value) AS null_count, min(value) AS min_value, max(value) AS max_value,
    arg_min(value, row_pos) AS sample_value
FROM cells JOIN typed_paid_transactions USING (row_pos)
WHERE table_name = 'paid_transactions' GROUP BY ALL
