SELECT referral_id, referrer_id, referral_at, count(*) OVER last_day AS window_referrals,
    count(DISTINCT referee_phone) OVER last_day AS window_phones
FROM current_referrals WHERE referrer_id IS NOT NULL AND referral_at IS NOT NULL
WINDOW last_day AS (PARTITION BY referrer_id ORDER BY referral_at RANGE INTERVAL 24 HOURS PRECEDING)
QUALIFY window_referrals >= 10
