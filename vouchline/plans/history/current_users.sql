SELECT u.user_id, u.* EXCLUDE (user_id), history_rows
FROM current_user_rows u
JOIN (SELECT user_id, count(*) AS history_rows FROM typed_user_logs GROUP BY ALL) h
    ON h.user_id IS NOT DISTINCT FROM u.user_id
