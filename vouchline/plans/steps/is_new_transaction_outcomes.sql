SELECT r.row_pos, transaction_type, (@tidy(transaction_type) = 'New') IS TRUE AS is_new_transaction
FROM typed_user_referrals r LEFT JOIN typed_paid_transactions t USING (transaction_id)
