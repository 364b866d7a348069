WITH reread AS (
    SELECT v.*, timezone(z.name, timezone('UTC', transaction_at)) AS paid_for_referrer,
        timezone(t.name, timezone('UTC', referral_at)) AS referred_for_club
    FROM validated v
    JOIN pg_timezone_names() z ON z.name = zone_name
    JOIN pg_timezone_names() t ON t.name = coalesce(timezone_transaction, zone_name)
    WHERE has_reward AND is_successful AND has_transaction AND is_paid AND is_new_transaction
        AND membership_active AND referrer_not_deleted AND reward_granted
)
SELECT row_pos, referral_id, referral_at, transaction_at, num_reward_days, is_business_logic_valid,
    @month(paid_for_referrer) = @month(local_referral_at) AS valid_in_referrer_zone,
    @month(referred_for_club) = @month(local_transaction_at) AS valid_in_club_zone,
    @month(referral_at) = @month(transaction_at) AS valid_in_utc
FROM reread
WHERE (NOT is_business_logic_valid) IN (valid_in_referrer_zone, valid_in_club_zone, valid_in_utc)
