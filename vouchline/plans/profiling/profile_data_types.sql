WITH counted AS (
    SELECT table_name, column_name, count(value) AS value_count, count(@flag(value)) AS flag_count,
        count(@number(value)) AS number_count, count(@date(value)) AS date_count,
        count(@instant(value)) AS instant_count
    FROM source_columns LEFT JOIN cells USING (table_name, column_name) GROUP BY ALL
)
SELECT *,
    CASE value_count WHEN 0 THEN 'string' WHEN flag_count THEN 'boolean' WHEN number_count THEN 'bigint'
        WHEN date_count THEN 'date' WHEN instant_count THEN 'timestamp' ELSE 'string' END AS data_type,
    CASE WHEN flag_count > value_count / 2 THEN 'boolean' WHEN number_count > value_count / 2 THEN 'bigint'
        WHEN date_count > value_count / 2 THEN 'date' WHEN instant_count > value_count / 2 THEN 'timestamp'
        ELSE 'string' END AS likely_type
FROM counted
