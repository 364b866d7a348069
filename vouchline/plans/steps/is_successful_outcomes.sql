SELECT r.row_pos, description AS referral_status, (@tidy(description) = 'Berhasil') IS TRUE AS is_successful
FROM typed_user_referrals r LEFT JOIN typed_user_referral_statuses s ON s.id = user_referral_status_id
