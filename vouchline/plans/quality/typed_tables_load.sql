SELECT t.*, (
        (@text(r.referral_at) IS NOT NULL AND t.referral_at IS NULL)::INTEGER
        + (@text(r.updated_at) IS NOT NULL AND t.updated_at IS NULL)::INTEGER
        + (@text(r.referral_reward_id) IS NOT NULL AND t.referral_reward_id IS NULL)::INTEGER
        + (@text(r.user_referral_status_id) IS NOT NULL AND t.user_referral_status_id IS NULL)::INTEGER
    ) AS unreadable_count
FROM typed_user_referrals t JOIN user_referrals r USING (row_pos)
