SELECT r.row_pos, transaction_id, t.* EXCLUDE (row_pos, transaction_id)
FROM typed_user_referrals r LEFT JOIN typed_paid_transactions t USING (transaction_id)
