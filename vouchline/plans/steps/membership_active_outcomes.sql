SELECT row_pos, local_referral_at, referrer_membership_expired, membership_active FROM validated
