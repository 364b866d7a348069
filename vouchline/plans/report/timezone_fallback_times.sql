SELECT referral_details_id,
    CASE WHEN timezone_referrer IS NOT NULL THEN 'referrer' WHEN timezone_transaction IS NOT NULL THEN 'transaction'
        WHEN timezone_lead IS NOT NULL THEN 'lead' END AS zone_source,
    zone_name, local_referral_at AS referral_at, local_updated_at AS updated_at,
    local_reward_granted_at AS reward_granted_at, local_transaction_at AS transaction_at
FROM validated_versions WHERE batch_no = 0 AND fallback
