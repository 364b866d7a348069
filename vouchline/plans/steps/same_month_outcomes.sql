SELECT row_pos, local_referral_at, local_transaction_at, same_month FROM validated
