WITH marked AS (
    SELECT *, created_at > lag(created_at) OVER (PARTITION BY user_referral_id ORDER BY created_at)
        + INTERVAL 10 MINUTES AS starts
    FROM typed_user_referral_logs WHERE user_referral_id IS NOT NULL AND created_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_referral_id ORDER BY created_at) AS place FROM marked
)
SELECT user_referral_id, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS log_rows,
    count(*) FILTER (is_reward_granted) AS granted_rows
FROM numbered GROUP BY user_referral_id, place HAVING log_rows >= 5
