WITH dated AS (
    SELECT *, @month(created_at) AS logged_in FROM typed_user_referral_logs
    WHERE user_referral_id IS NOT NULL AND created_at IS NOT NULL
),
states AS (
    SELECT m.logged_in, user_referral_id,
        first(is_reward_granted ORDER BY created_at DESC, row_pos) IS TRUE AS is_granted,
        first(is_reward_granted ORDER BY created_at DESC, row_pos) FILTER (d.logged_in < m.logged_in)
            IS TRUE AS was_granted
    FROM (SELECT DISTINCT logged_in FROM dated) m JOIN dated d ON d.logged_in <= m.logged_in
    GROUP BY 1, 2
)
SELECT logged_in AS month, count(*) AS referrals, count(*) FILTER (is_granted) AS granted,
    count(*) FILTER (is_granted AND NOT was_granted) AS newly_granted,
    count(*) FILTER (was_granted AND NOT is_granted) AS revoked
FROM states GROUP BY ALL
