SELECT table_name, count(DISTINCT column_name)::INTEGER AS column_count, count(DISTINCT row_pos) AS row_count
FROM source_columns LEFT JOIN cells USING (table_name, column_name) GROUP BY ALL
