WITH directions AS (
    SELECT table_name, a.column_name AS determinant, b.column_name AS dependent
    FROM source_columns a JOIN source_columns b USING (table_name)
    WHERE table_name IN ('user_logs', 'lead_log', 'paid_transactions') AND determinant <> dependent
),
filled AS (SELECT * FROM cells WHERE value IS NOT NULL AND table_name IN (SELECT table_name FROM directions)),
together AS (
    SELECT table_name, a.column_name AS determinant, b.column_name AS dependent, a.value, b.value AS other,
        count(*) AS n
    FROM filled a JOIN filled b USING (table_name, row_pos) GROUP BY ALL
),
per_value AS (
    SELECT table_name, determinant, dependent, value, sum(n) AS total, max(n) AS kept, count(*) AS variants
    FROM together GROUP BY ALL
)
SELECT table_name, determinant, dependent, coalesce(sum(total), 0)::BIGINT AS compared_rows,
    count(*) FILTER (variants > 1) AS conflicting_values, coalesce(sum(total - kept), 0)::BIGINT AS violating_rows,
    sum(kept) / sum(total) AS strength
FROM directions LEFT JOIN per_value USING (table_name, determinant, dependent) GROUP BY ALL
