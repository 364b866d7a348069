WITH saves AS (SELECT @number(user_log_id) AS id, min(@instant(saved_at)) AS save_time FROM user_log_saves GROUP BY 1),
referred AS (
    SELECT date_trunc('month', referral_at) AS month_start, referrer_id AS user_id, count(*) AS made
    FROM current_referrals WHERE referral_at IS NOT NULL GROUP BY ALL
),
held AS (
    SELECT * FROM typed_user_logs JOIN saves USING (id)
    JOIN (SELECT DISTINCT month_start FROM referred) ON save_time <= month_start
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, month_start ORDER BY id DESC, row_pos) = 1
)
SELECT @month(month_start) AS month, homeclub, count(*) AS active_members, count(made) AS referring_members,
    coalesce(sum(made), 0)::BIGINT AS referrals, count(made) / count(*) AS participation
FROM held LEFT JOIN referred USING (month_start, user_id)
WHERE NOT is_deleted AND membership_expired_date >= month_start GROUP BY 1, 2
