SELECT referrer_id, referrer_homeclub, count(*) AS report_rows,
    count(*) FILTER (NOT is_business_logic_valid) AS invalid_rows, invalid_rows / report_rows AS invalid_share,
    count(DISTINCT referral_id) AS referrals, count(DISTINCT referee_phone) AS referee_phones,
    coalesce(sum(num_reward_days) FILTER (is_business_logic_valid), 0)::BIGINT AS valid_days,
    coalesce(sum(num_reward_days) FILTER (NOT is_business_logic_valid), 0)::BIGINT AS invalid_days,
    rank() OVER (ORDER BY invalid_rows DESC, invalid_days DESC) AS review_rank
FROM report WHERE referrer_id IS NOT NULL GROUP BY 1, 2
