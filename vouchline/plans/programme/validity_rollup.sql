WITH grouped AS (
    SELECT referral_at[:7] AS month, referrer_homeclub, @tidy(referral_source_category) AS referral_source_category,
        referrer_id, is_business_logic_valid
    FROM report
)
SELECT (3 - bit_count(grouping(month, referrer_homeclub, referral_source_category)))::INTEGER AS level,
    month, referrer_homeclub, referral_source_category,
    count(*) FILTER (is_business_logic_valid) AS valid_count,
    count(*) FILTER (NOT is_business_logic_valid) AS invalid_count,
    count(*) AS total, invalid_count / nullif(total, 0) AS invalid_share, count(DISTINCT referrer_id) AS referrers
FROM grouped GROUP BY ROLLUP (month, referrer_homeclub, referral_source_category)
