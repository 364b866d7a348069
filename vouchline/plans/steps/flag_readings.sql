SELECT table_name, column_name, row_pos, value, @flag(value) AS read_as
FROM cells JOIN source_columns USING (table_name, column_name)
WHERE kind = 'flag'
