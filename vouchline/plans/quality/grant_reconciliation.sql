SELECT g.row_pos, g.user_referral_id, g.source_transaction_id, r.transaction_id AS referral_transaction_id,
    CASE WHEN r.referral_id IS NULL THEN 'unknown_referral'
        WHEN g.source_transaction_id IS NULL THEN 'no_source'
        WHEN r.transaction_id IS DISTINCT FROM g.source_transaction_id THEN 'other_transaction'
        WHEN NOT EXISTS (FROM typed_paid_transactions t WHERE t.transaction_id = g.source_transaction_id)
            THEN 'transaction_not_found'
        WHEN g.source_transaction_id IN (
            SELECT transaction_id FROM typed_paid_transactions WHERE @tidy(transaction_status) IS DISTINCT FROM 'Paid'
        ) THEN 'not_paid'
        ELSE 'ok' END AS outcome
FROM typed_user_referral_logs g LEFT JOIN current_referrals r ON r.referral_id = g.user_referral_id
WHERE g.is_reward_granted
