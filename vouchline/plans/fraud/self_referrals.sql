WITH flagged AS (
    SELECT referral_id, referrer_id, (referee_id = referrer_id) IS TRUE AS same_id,
        (referee_phone = u.phone_number) IS TRUE AS current_phone,
        NOT current_phone AND EXISTS (
            FROM typed_user_logs h WHERE h.user_id = r.referrer_id AND h.phone_number = r.referee_phone
        ) AS former_phone
    FROM current_referrals r LEFT JOIN current_user_rows u ON u.user_id = referrer_id
)
SELECT * FROM flagged WHERE same_id OR current_phone OR former_phone
