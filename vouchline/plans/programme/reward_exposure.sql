WITH accounted AS (
    SELECT referrer_homeclub, coalesce(@month(local_referral_at), 'unknown') AS month, num_reward_days,
        CASE WHEN is_business_logic_valid THEN 'earned' WHEN reward_granted THEN 'wrong'
            WHEN is_successful AND has_transaction AND is_paid AND is_new_transaction AND same_month
                AND membership_active AND referrer_not_deleted THEN 'owed'
            ELSE 'withheld' END AS account
    FROM validated WHERE num_reward_days > 0
)
SELECT referrer_homeclub, month,
    sum(if(account = 'earned', num_reward_days, 0))::BIGINT AS earned_days,
    sum(if(account = 'wrong', num_reward_days, 0))::BIGINT AS wrongly_granted_days,
    sum(if(account = 'owed', num_reward_days, 0))::BIGINT AS owed_days,
    sum(if(account = 'withheld', num_reward_days, 0))::BIGINT AS withheld_days,
    (sum(wrongly_granted_days) OVER (PARTITION BY referrer_homeclub ORDER BY month = 'unknown', month))::BIGINT
        AS wrongly_granted_to_date
FROM accounted GROUP BY 1, 2
