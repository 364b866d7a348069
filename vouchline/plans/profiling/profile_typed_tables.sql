WITH stored AS (
    SELECT 'customer' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM customer)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'orders', * FROM (SELECT COLUMNS(*)::VARCHAR FROM orders)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'lineitem', * FROM (SELECT COLUMNS(*)::VARCHAR FROM lineitem)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'events', * FROM (SELECT COLUMNS(*)::VARCHAR FROM events)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
kinds AS (
    SELECT table_name, column_name,
        CASE WHEN data_type = 'VARCHAR' THEN 'text' WHEN data_type LIKE 'TIMESTAMP%' THEN 'time'
            ELSE 'number' END AS kind
    FROM information_schema.columns WHERE table_name IN ('customer', 'orders', 'lineitem', 'events')
),
typed AS (
    SELECT table_name, column_name, kind, is_cell, CASE WHEN cell = '-0.0' THEN '0.0' ELSE @text(cell) END AS value,
        CASE kind WHEN 'number' THEN try_cast(value AS DOUBLE) END AS amount,
        CASE kind WHEN 'time' THEN try_cast(value AS TIMESTAMP) END AS moment,
        CASE kind WHEN 'text' THEN value END AS words
    FROM kinds LEFT JOIN (SELECT *, true AS is_cell FROM stored) USING (table_name, column_name)
)
SELECT table_name, column_name, kind, count(is_cell) AS total_rows, count(is_cell) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count, min(amount) AS min_number, max(amount) AS max_number,
    min(moment) AS min_time, max(moment) AS max_time, min(words) AS min_text, max(words) AS max_text
FROM typed GROUP BY ALL
