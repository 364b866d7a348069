WITH arrivals AS (
    SELECT 'user_referrals' AS table_name, row_pos, epoch_us(referral_at) AS micros FROM typed_user_referrals
    UNION ALL SELECT 'user_referral_logs', row_pos, epoch_us(created_at) FROM typed_user_referral_logs
    UNION ALL SELECT 'paid_transactions', row_pos, epoch_us(transaction_at) FROM typed_paid_transactions
),
measured AS (
    SELECT table_name, CASE WHEN micros IS NOT NULL THEN greatest(0, max(micros) OVER earlier - micros) END AS late
    FROM arrivals
    WINDOW earlier AS (PARTITION BY table_name ORDER BY row_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT table_name,
    CASE WHEN late IS NULL THEN 'no_time' WHEN late = 0 THEN 'in_order' WHEN late <= 3600e6 THEN 'hour'
        WHEN late <= 86400e6 THEN 'day' WHEN late <= 7 * 86400e6 THEN 'week' ELSE 'longer' END AS band,
    count(*) AS row_count, max(late) // 1000000 AS max_late_seconds
FROM measured GROUP BY ALL
