SELECT row_pos, referral_id, referral_source, referral_at, referrer_id, referee_id, transaction_id,
    referral_status, num_reward_days, transaction_status, transaction_type, transaction_at, timezone_transaction,
    is_reward_granted, reward_granted_at, referrer_homeclub, timezone_referrer, referrer_membership_expired,
    referrer_is_deleted, lead_source_category, timezone_lead
FROM joined_versions WHERE batch_no = 0
