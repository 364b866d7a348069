WITH printed AS (
    SELECT referral_details_id AS place, is_business_logic_valid, COLUMNS(* EXCLUDE (is_business_logic_valid))::VARCHAR
    FROM report
)
SELECT is_business_logic_valid, column_name, count(*) AS total_rows, count(*) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count, min(value) AS min_value, max(value) AS max_value,
    arg_min(value, place) AS sample_value
FROM printed UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (place, is_business_logic_valid))))
GROUP BY ALL
