SELECT r.row_pos, transaction_status, (@tidy(transaction_status) = 'Paid') IS TRUE AS is_paid
FROM typed_user_referrals r LEFT JOIN typed_paid_transactions t USING (transaction_id)
