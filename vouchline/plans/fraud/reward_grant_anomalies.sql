WITH decisions AS (
    SELECT DISTINCT user_referral_id, created_at, is_reward_granted FROM typed_user_referral_logs
    WHERE user_referral_id IS NOT NULL AND created_at IS NOT NULL AND is_reward_granted IS NOT NULL
),
paired AS (
    SELECT *,
        lag(is_reward_granted) OVER (PARTITION BY user_referral_id ORDER BY created_at, is_reward_granted) AS earlier
    FROM decisions
)
SELECT user_referral_id, count(*) FILTER (is_reward_granted) AS grants,
    count(*) FILTER (earlier AND NOT is_reward_granted) AS revocations,
    count(*) - count(DISTINCT created_at) AS conflicts,
    min(created_at) FILTER (is_reward_granted) AS first_granted_at,
    max(created_at) FILTER (is_reward_granted) AS last_granted_at
FROM paired GROUP BY 1 HAVING grants > 1 OR revocations > 0 OR conflicts > 0
