SELECT referral_id, referee_phone, row_number() OVER claims AS claim_no, referrer_id,
    first_value(referral_id) OVER claims AS first_referral_id,
    first_value(referrer_id) OVER claims AS first_referrer_id,
    (referrer_id = first_referrer_id) IS TRUE AS same_referrer,
    (epoch_us(referral_at) - epoch_us(lag(referral_at) OVER claims)) // 1000000 AS seconds_since_previous
FROM current_referrals WHERE referee_phone IS NOT NULL
WINDOW claims AS (PARTITION BY referee_phone ORDER BY referral_at NULLS LAST, referral_id)
QUALIFY count(*) OVER (PARTITION BY referee_phone) > 1
