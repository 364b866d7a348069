SELECT r.row_pos, try_cast(regexp_extract(reward_value, '[0-9]+') AS BIGINT)::VARCHAR AS printed_days
FROM typed_user_referrals r LEFT JOIN typed_referral_rewards w ON w.id = referral_reward_id
