WITH names AS (
    SELECT unnest([
        'has_reward', 'is_successful', 'has_transaction', 'is_paid', 'is_new_transaction', 'same_month',
        'membership_active', 'referrer_not_deleted', 'reward_granted'
    ]) AS rule_name
),
failures AS (
    SELECT rule_name, referrer_id, num_reward_days, count(*) OVER (PARTITION BY referral_details_id) AS failed
    FROM validated UNPIVOT (holds FOR rule_name IN (
        has_reward, is_successful, has_transaction, is_paid, is_new_transaction, same_month,
        membership_active, referrer_not_deleted, reward_granted
    ))
    WHERE NOT is_business_logic_valid AND NOT holds
)
SELECT rule_name, count(failed) AS failed_rows, count(*) FILTER (failed = 1) AS sole_rows,
    coalesce(sum(num_reward_days), 0)::BIGINT AS failed_days,
    coalesce(sum(num_reward_days) FILTER (failed = 1), 0)::BIGINT AS sole_days,
    count(DISTINCT referrer_id) AS referrers
FROM names LEFT JOIN failures USING (rule_name) GROUP BY ALL
