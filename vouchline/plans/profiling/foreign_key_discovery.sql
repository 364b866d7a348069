WITH held AS (
    SELECT table_name, column_name, value, count(*) OVER per_column AS size,
        max(count(*)) OVER per_column = 1 AS is_unique
    FROM cells WHERE value IS NOT NULL GROUP BY table_name, column_name, value
    WINDOW per_column AS (PARTITION BY table_name, column_name)
)
SELECT c.table_name AS child_table, c.column_name AS child_column, p.table_name AS parent_table,
    p.column_name AS parent_column, count(*) AS shared_values, any_value(c.size) AS child_values,
    shared_values / child_values AS containment, any_value(p.is_unique) AS parent_is_unique
FROM held c JOIN held p ON p.value = c.value AND p.table_name <> c.table_name
GROUP BY 1, 2, 3, 4
