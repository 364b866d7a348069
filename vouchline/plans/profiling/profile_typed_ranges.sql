WITH parsed AS (
    SELECT table_name, column_name, kind, value,
        CASE kind WHEN 'number' THEN @number(value) END AS whole,
        CASE kind WHEN 'date' THEN (@date(value))::TIMESTAMP WHEN 'instant' THEN @instant(value) END AS moment
    FROM source_columns LEFT JOIN cells USING (table_name, column_name)
    WHERE kind IN ('number', 'date', 'instant')
),
printed AS (
    SELECT *, CASE kind WHEN 'number' THEN whole::VARCHAR WHEN 'date' THEN moment::DATE::VARCHAR
        ELSE @printed(moment) END AS shown
    FROM parsed
),
sorted AS (
    SELECT table_name, column_name, kind, count(shown) AS readable_count,
        count(value) - count(shown) AS unreadable_count,
        list(shown ORDER BY whole, moment) FILTER (shown IS NOT NULL) AS rising
    FROM printed GROUP BY ALL
)
SELECT * EXCLUDE (rising), rising[1] AS min_value, rising[(readable_count + 1) // 2] AS median_value,
    rising[-1] AS max_value
FROM sorted
