SELECT table_name, column_name,
    CASE WHEN regexp_full_match(value, '[0-9a-f]{32}') THEN 'HEX'
        ELSE regexp_replace(regexp_replace(value, '[0-9]+', '9', 'g'), '\p{L}+', 'A', 'g') END AS shape,
    count(*) AS row_count, min(length(value))::INTEGER AS min_length, max(length(value))::INTEGER AS max_length,
    arg_min(value, row_pos) AS example
FROM cells WHERE value IS NOT NULL GROUP BY ALL
