SELECT referral_details_id, referral_id, log_pos, reward_granted_at AS log_created_at, is_reward_granted,
    is_business_logic_valid
FROM validated
