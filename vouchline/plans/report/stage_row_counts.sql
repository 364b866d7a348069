SELECT 'loaded' AS stage, 'lead_log' AS subject, count(*) AS row_count FROM lead_log
UNION ALL SELECT 'loaded', 'paid_transactions', count(*) FROM paid_transactions
UNION ALL SELECT 'loaded', 'referral_rewards', count(*) FROM referral_rewards
UNION ALL SELECT 'loaded', 'user_logs', count(*) FROM user_logs
UNION ALL SELECT 'loaded', 'user_referral_logs', count(*) FROM user_referral_logs
UNION ALL SELECT 'loaded', 'user_referral_statuses', count(*) FROM user_referral_statuses
UNION ALL SELECT 'loaded', 'user_referrals', count(*) FROM user_referrals
UNION ALL SELECT 'current', 'user_logs', count(*) FROM current_user_rows
UNION ALL SELECT 'current', 'lead_log', count(*) FROM current_lead_rows
UNION ALL SELECT 'current', 'user_referral_logs', count(*) FROM current_log_rows
UNION ALL SELECT 'joined', 'rows', count(*) FROM report
UNION ALL SELECT 'joined', 'extra_rows', count(*) - (SELECT count(*) FROM user_referrals) FROM report
UNION ALL SELECT 'verdict', 'valid', count(*) FROM report WHERE is_business_logic_valid
UNION ALL SELECT 'verdict', 'invalid', count(*) FROM report WHERE NOT is_business_logic_valid
