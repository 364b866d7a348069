SELECT 100 + row_number() OVER (ORDER BY row_pos) AS referral_details_id, row_pos, referral_id
FROM typed_user_referrals
