SELECT referral_details_id, referral_id, epoch_us(transaction_at) - epoch_us(referral_at) AS lag_micros, is_after,
    is_business_logic_valid, is_business_logic_valid AND (is_after OR NOT has_reward) AS valid_with_order
FROM validated
