SELECT coalesce(referral_at[:7], 'unknown') AS referral_month, count(*) AS report_rows,
    count(*) FILTER (is_business_logic_valid) AS valid_rows,
    coalesce(sum(num_reward_days), 0)::BIGINT AS reward_days,
    min(referral_details_id) AS first_id, max(referral_details_id) AS last_id
FROM report GROUP BY ALL
