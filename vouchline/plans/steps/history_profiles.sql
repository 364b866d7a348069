SELECT * FROM profile WHERE table_name IN ('user_logs', 'lead_log', 'user_referral_logs')
