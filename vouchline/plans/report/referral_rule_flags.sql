SELECT referral_details_id, referral_id, has_reward, is_successful, has_transaction, is_paid, is_new_transaction,
    same_month, membership_active, referrer_not_deleted, reward_granted, valid_rewarded, valid_unrewarded
FROM validated
