SELECT table_name, column_name, null_percentage, populated_pct FROM profile
