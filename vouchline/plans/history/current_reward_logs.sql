SELECT g.user_referral_id, row_pos, created_at, is_reward_granted, source_transaction_id, history_rows
FROM current_log_rows g
JOIN (SELECT user_referral_id, count(*) AS history_rows FROM typed_user_referral_logs GROUP BY ALL) h
    ON h.user_referral_id IS NOT DISTINCT FROM g.user_referral_id
