SELECT referrer_id, time_bucket(INTERVAL 15 MINUTES, referral_at) - to_minutes(back) AS window_start,
    count(DISTINCT referral_id) AS referrals
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM typed_user_referrals)
WHERE referrer_id IS NOT NULL AND referral_at IS NOT NULL
GROUP BY ALL HAVING referrals >= 5
