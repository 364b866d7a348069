SELECT table_name, column_name, sample_value FROM profile
