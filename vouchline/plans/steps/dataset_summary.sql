SELECT table_name, total_rows, column_name, null_count, distinct_count, populated_pct, min_value, max_value
FROM profile
