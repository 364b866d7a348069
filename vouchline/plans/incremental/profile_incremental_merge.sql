WITH delivered AS (
    SELECT batch_no AS came_in, column_name, @text(cell) AS value
    FROM (SELECT 0 AS batch_no, * FROM user_referrals UNION ALL BY NAME SELECT * FROM user_referral_updates)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_pos, batch_no))))
),
wanted AS (
    SELECT unnest((SELECT list_distinct([0] || coalesce(list(batch_no), [])) FROM user_referral_updates)) AS batch_no,
        column_name
    FROM source_columns WHERE table_name = 'user_referrals'
)
SELECT batch_no, w.column_name, count(came_in) AS total_rows, count(came_in) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    count(DISTINCT value) - count(DISTINCT value) FILTER (came_in < batch_no) AS new_values,
    min(value) AS min_value, max(value) AS max_value
FROM wanted w LEFT JOIN delivered d ON d.column_name = w.column_name AND came_in <= batch_no
GROUP BY ALL
