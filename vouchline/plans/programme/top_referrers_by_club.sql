WITH earned AS (
    SELECT * FROM report
    WHERE is_business_logic_valid AND num_reward_days > 0 AND referral_id IS NOT NULL AND referrer_homeclub IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY referral_id ORDER BY referral_details_id) = 1
),
totals AS (
    SELECT referrer_homeclub, referral_at[:7] AS month, referrer_id, sum(num_reward_days)::BIGINT AS reward_days,
        count(*) AS referrals
    FROM earned GROUP BY ALL
)
SELECT referrer_homeclub, month,
    (row_number() OVER (PARTITION BY referrer_homeclub, month ORDER BY reward_days DESC, referrals DESC, referrer_id))
        ::INTEGER AS place,
    referrer_id, reward_days, referrals
FROM totals QUALIFY place <= 3
