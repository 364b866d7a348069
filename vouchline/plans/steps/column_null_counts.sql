SELECT table_name, column_name, total_rows, null_count FROM profile
