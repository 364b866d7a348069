WITH final_payments AS (
    SELECT transaction_id, @tidy(transaction_status) AS status, transaction_at FROM typed_paid_transactions
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY transaction_at DESC NULLS LAST, (status IN ('Refunded', 'Void')) IS NOT TRUE, row_pos
    ) = 1
)
SELECT referral_id, referrer_id, transaction_id, status AS transaction_status, transaction_at AS reversed_at,
    created_at AS reward_granted_at
FROM current_referrals
JOIN current_log_rows ON user_referral_id = referral_id
JOIN final_payments USING (transaction_id)
WHERE is_reward_granted AND status IN ('Refunded', 'Void')
