WITH times AS (
    SELECT referrer_id, is_business_logic_valid,
        unnest(['referral_at', 'updated_at', 'reward_granted_at', 'transaction_at']) AS column_name,
        unnest([referral_at, updated_at, reward_granted_at, transaction_at]) AS instant,
        unnest([local_referral_at, local_updated_at, local_reward_granted_at, local_transaction_at]) AS shown,
        unnest([zone_name, zone_name, zone_name, coalesce(timezone_transaction, zone_name)]) AS offered
    FROM validated
)
SELECT column_name,
    CASE WHEN instant IS NULL THEN 'no_instant' WHEN offered IS NOT NULL THEN 'unknown_zone'
        WHEN referrer_id IS NULL THEN 'no_referrer'
        WHEN referrer_id IN (SELECT user_id FROM typed_user_logs) THEN 'no_zone' ELSE 'unknown_referrer' END AS cause,
    count(*) AS row_count, count(*) FILTER (NOT is_business_logic_valid) AS invalid_rows
FROM times WHERE shown IS NULL GROUP BY ALL
