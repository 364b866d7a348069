WITH counted AS (
    SELECT table_name, column_name, value, count(*) AS row_count FROM cells WHERE value IS NOT NULL GROUP BY ALL
)
SELECT table_name, column_name,
    (row_number() OVER (per_column ORDER BY row_count DESC, value))::INTEGER AS value_rank,
    value, row_count, row_count / sum(row_count) OVER per_column AS share
FROM counted
WINDOW per_column AS (PARTITION BY table_name, column_name)
QUALIFY value_rank <= 10
