SELECT row_pos, transaction_id, transaction_id IS NOT NULL AS has_transaction FROM typed_user_referrals
