SELECT r.row_pos, user_referral_status_id, description AS referral_status
FROM typed_user_referrals r LEFT JOIN typed_user_referral_statuses s ON s.id = user_referral_status_id
