SELECT transaction_id, count(*) AS referrals, count(DISTINCT referrer_id) AS referrers,
    count(*) FILTER (is_reward_granted) AS granted_referrals,
    first(referral_id ORDER BY referral_at NULLS LAST, referral_id) AS first_referral_id,
    (transaction_id IN (SELECT transaction_id FROM paid_transactions)) IS TRUE AS transaction_found
FROM current_referrals LEFT JOIN current_log_rows ON user_referral_id = referral_id
WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
