SELECT r.row_pos, is_deleted AS referrer_is_deleted, is_deleted IS FALSE AS referrer_not_deleted
FROM typed_user_referrals r LEFT JOIN current_user_rows u ON user_id = referrer_id
