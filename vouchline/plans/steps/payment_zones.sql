SELECT r.row_pos, timezone_transaction, timezone_homeclub AS timezone_referrer,
    coalesce(timezone_transaction, timezone_homeclub) AS zone_name
FROM typed_user_referrals r LEFT JOIN typed_paid_transactions t USING (transaction_id)
LEFT JOIN current_user_rows u ON user_id = referrer_id
