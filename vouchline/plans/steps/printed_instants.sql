SELECT table_name, column_name, row_pos, value, strftime(@instant(value), '%Y-%m-%d %H:%M:%S') AS read_as
FROM cells JOIN source_columns USING (table_name, column_name)
WHERE kind = 'instant'
