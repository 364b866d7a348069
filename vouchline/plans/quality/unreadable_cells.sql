SELECT table_name, row_pos, column_name, kind AS expected_type, value AS raw_value
FROM cells JOIN source_columns USING (table_name, column_name)
WHERE value IS NOT NULL
    AND column_name <> CASE table_name WHEN 'user_referral_logs' THEN 'id' ELSE 'created_at' END
    AND CASE kind WHEN 'number' THEN @number(value) IS NULL WHEN 'flag' THEN @flag(value) IS NULL
        WHEN 'date' THEN @date(value) IS NULL WHEN 'instant' THEN @instant(value) IS NULL
        WHEN 'zone' THEN NOT @known(value) END
