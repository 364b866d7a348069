SELECT * FROM current_log_rows
