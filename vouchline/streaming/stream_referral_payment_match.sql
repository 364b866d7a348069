SELECT r.row_pos AS referral_pos, t.row_pos AS transaction_pos, transaction_id, referral_id, referrer_id,
    epoch_us(transaction_at) - epoch_us(referral_at) AS lag_micros
FROM typed_user_referrals r JOIN typed_paid_transactions t USING (transaction_id)
WHERE @tidy(transaction_status) = 'Paid'
    AND transaction_at > referral_at AND transaction_at <= referral_at + INTERVAL 31 DAYS
