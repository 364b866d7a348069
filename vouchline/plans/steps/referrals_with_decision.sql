SELECT r.row_pos, referral_id, is_reward_granted, created_at AS reward_granted_at
FROM typed_user_referrals r LEFT JOIN current_log_rows g ON user_referral_id = referral_id
