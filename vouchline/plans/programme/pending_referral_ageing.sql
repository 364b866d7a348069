WITH pending AS (
    SELECT u.homeclub,
        (epoch_us((SELECT max(referral_at) FROM current_referrals)) - epoch_us(referral_at)) // 86400000000 AS waited,
        transaction_id IN (SELECT transaction_id FROM typed_paid_transactions WHERE @tidy(transaction_status) = 'Paid')
            AS is_paid
    FROM current_referrals LEFT JOIN current_user_rows u ON u.user_id = referrer_id
    WHERE referral_at IS NOT NULL
        AND user_referral_status_id
            IN (SELECT id FROM typed_user_referral_statuses WHERE @tidy(description) = 'Menunggu')
)
SELECT homeclub,
    CASE WHEN waited <= 7 THEN '0-7' WHEN waited <= 30 THEN '8-30' WHEN waited <= 90 THEN '31-90'
        ELSE '91+' END AS age_band,
    count(*) AS referrals, count(*) FILTER (is_paid) AS already_paid, max(waited) AS oldest_days
FROM pending GROUP BY ALL
