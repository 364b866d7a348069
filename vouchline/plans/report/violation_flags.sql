SELECT referral_details_id, referral_id,
    has_reward AND NOT is_successful AS reward_without_success,
    has_reward AND transaction_id IS NULL AS reward_without_transaction,
    is_paid AND NOT has_reward AS paid_without_reward,
    is_successful AND NOT has_reward AS success_without_reward,
    is_before AS transaction_before_referral,
    is_business_logic_valid AND NOT has_violation AS is_strictly_valid
FROM validated
