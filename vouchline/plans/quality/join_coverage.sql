WITH asked AS (
    SELECT unnest(['status', 'reward', 'log', 'transaction', 'referrer', 'lead']) AS join_name,
        unnest([
            user_referral_status_id::VARCHAR, referral_reward_id::VARCHAR, referral_id, transaction_id, referrer_id,
            referee_id
        ]) AS link
    FROM typed_user_referrals
),
offered AS (
    SELECT join_name, link, count(*) AS matches FROM (
        SELECT 'status' AS join_name, id::VARCHAR AS link FROM typed_user_referral_statuses
        UNION ALL SELECT 'reward', id::VARCHAR FROM typed_referral_rewards
        UNION ALL SELECT 'log', user_referral_id FROM current_log_rows
        UNION ALL SELECT 'transaction', transaction_id FROM typed_paid_transactions
        UNION ALL SELECT 'referrer', user_id FROM current_user_rows
        UNION ALL SELECT 'lead', lead_id FROM current_lead_rows
    ) WHERE link IS NOT NULL GROUP BY ALL
),
sides AS (
    SELECT join_name, link, matches, asked.join_name IS NOT NULL AS is_referral
    FROM asked FULL JOIN offered USING (join_name, link)
)
SELECT join_name, count(*) FILTER (is_referral AND link IS NULL) AS null_key_rows,
    count(matches) FILTER (is_referral) AS matched_rows, count(link) FILTER (matches IS NULL) AS unmatched_rows,
    count(*) FILTER (is_referral AND matches > 1) AS multiplied_rows,
    count(DISTINCT link) FILTER (matches IS NULL) AS unmatched_keys, count(*) FILTER (NOT is_referral) AS unused_keys
FROM (VALUES ('status'), ('reward'), ('log'), ('transaction'), ('referrer'), ('lead')) listed(join_name)
LEFT JOIN sides USING (join_name) GROUP BY ALL
