SELECT r.row_pos, is_reward_granted, is_reward_granted IS TRUE AS reward_granted
FROM typed_user_referrals r LEFT JOIN current_log_rows g ON user_referral_id = referral_id
