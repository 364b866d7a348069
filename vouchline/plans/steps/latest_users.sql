SELECT * FROM current_user_rows
