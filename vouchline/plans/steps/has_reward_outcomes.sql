SELECT r.row_pos, try_cast(regexp_extract(reward_value, '[0-9]+') AS BIGINT) AS num_reward_days,
    (num_reward_days > 0) IS TRUE AS has_reward
FROM typed_user_referrals r LEFT JOIN typed_referral_rewards w ON w.id = referral_reward_id
