SELECT table_name, column_name, row_pos, value, coalesce(@strip(value), '') AS read_as
FROM cells JOIN source_columns USING (table_name, column_name)
WHERE column_name IN ('referral_source', 'description', 'transaction_status', 'transaction_type', 'source_category')
