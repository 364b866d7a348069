WITH dated AS (
    SELECT date_trunc('month', r.referral_at) AS first_day, column_name, value
    FROM cells JOIN typed_user_referrals r USING (row_pos)
    WHERE table_name = 'user_referrals' AND r.referral_at IS NOT NULL
),
shares AS (
    SELECT first_day, column_name, value, count(*) / sum(count(*)) OVER (PARTITION BY first_day, column_name) AS share
    FROM dated GROUP BY first_day, column_name, value
),
moves AS (
    SELECT first_day, column_name, value, abs(sum(share)) AS move
    FROM (SELECT * FROM shares UNION ALL SELECT first_day + INTERVAL 1 MONTH, column_name, value, -share FROM shares)
    GROUP BY ALL
),
drifts AS (
    SELECT first_day, column_name, sum(move) / 2 AS drift FROM moves
    WHERE first_day - INTERVAL 1 MONTH IN (SELECT first_day FROM dated) GROUP BY ALL
)
SELECT @month(first_day) AS month, column_name, count(*) AS total_rows, avg((value IS NULL)::INTEGER) AS null_share,
    count(DISTINCT value) AS distinct_count, any_value(drift) AS drift
FROM dated LEFT JOIN drifts USING (first_day, column_name) GROUP BY ALL
