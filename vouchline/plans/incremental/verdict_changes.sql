WITH validity AS (
    SELECT batch_no, row_pos, bool_and(is_business_logic_valid) AS is_valid
    FROM validated_versions WHERE NOT fallback GROUP BY ALL
),
earlier AS (SELECT * FROM current_referrals JOIN validity USING (row_pos) WHERE batch_no = 0),
later AS (SELECT * FROM final_versions JOIN validity USING (batch_no, row_pos))
SELECT n.referral_id,
    if(o.referral_id IS NULL, 'new_', 'became_') || if(n.is_valid, 'valid', 'invalid') AS change, n.batch_no,
    CASE WHEN o.referral_id IS NOT NULL THEN concat_ws(',',
        if(o.referral_at IS DISTINCT FROM n.referral_at, 'referral_at', NULL),
        if(o.referral_id IS DISTINCT FROM n.referral_id, 'referral_id', NULL),
        if(o.referee_id IS DISTINCT FROM n.referee_id, 'referee_id', NULL),
        if(o.referee_name IS DISTINCT FROM n.referee_name, 'referee_name', NULL),
        if(o.referee_phone IS DISTINCT FROM n.referee_phone, 'referee_phone', NULL),
        if(o.referral_reward_id IS DISTINCT FROM n.referral_reward_id, 'referral_reward_id', NULL),
        if(o.referral_source IS DISTINCT FROM n.referral_source, 'referral_source', NULL),
        if(o.referrer_id IS DISTINCT FROM n.referrer_id, 'referrer_id', NULL),
        if(o.transaction_id IS DISTINCT FROM n.transaction_id, 'transaction_id', NULL),
        if(o.updated_at IS DISTINCT FROM n.updated_at, 'updated_at', NULL),
        if(o.user_referral_status_id IS DISTINCT FROM n.user_referral_status_id, 'user_referral_status_id', NULL)
    ) END AS changed_columns
FROM later n LEFT JOIN earlier o ON o.referral_id = n.referral_id
WHERE o.is_valid IS DISTINCT FROM n.is_valid
