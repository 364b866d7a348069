WITH tied AS (
    SELECT 'user_logs' AS table_name, user_id AS key_value, row_pos,
        row(*COLUMNS(* EXCLUDE (row_pos)))::VARCHAR AS content
    FROM typed_user_logs QUALIFY rank() OVER (PARTITION BY user_id ORDER BY id DESC NULLS LAST) = 1
    UNION ALL
    SELECT 'lead_log', lead_id, row_pos, row(*COLUMNS(* EXCLUDE (row_pos)))::VARCHAR
    FROM typed_lead_log QUALIFY rank() OVER (PARTITION BY lead_id ORDER BY id DESC NULLS LAST) = 1
    UNION ALL
    SELECT 'user_referral_logs', user_referral_id, row_pos, row(*COLUMNS(* EXCLUDE (row_pos, id)))::VARCHAR
    FROM typed_user_referral_logs
    QUALIFY rank() OVER (PARTITION BY user_referral_id ORDER BY created_at DESC NULLS LAST) = 1
    UNION ALL
    SELECT 'user_referrals', referral_id, row_pos, row(*COLUMNS(* EXCLUDE (row_pos)))::VARCHAR
    FROM typed_user_referrals QUALIFY rank() OVER (PARTITION BY referral_id ORDER BY updated_at DESC NULLS LAST) = 1
)
SELECT table_name, key_value, min(row_pos) AS kept_pos
FROM tied WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(DISTINCT content) > 1
