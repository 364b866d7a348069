SELECT r.row_pos, description AS referral_status,
    try_cast(regexp_extract(reward_value, '[0-9]+') AS BIGINT) AS num_reward_days,
    (@tidy(description) IN ('Menunggu', 'Tidak Berhasil') AND coalesce(num_reward_days, 0) = 0) IS TRUE
        AS valid_unrewarded
FROM typed_user_referrals r LEFT JOIN typed_user_referral_statuses s ON s.id = user_referral_status_id
LEFT JOIN typed_referral_rewards w ON w.id = referral_reward_id
