SELECT * FROM profile WHERE table_name = 'user_referrals'
