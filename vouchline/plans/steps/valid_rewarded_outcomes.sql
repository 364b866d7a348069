SELECT row_pos,
    len(list_filter([
        has_reward, is_successful, has_transaction, is_paid, is_new_transaction, same_month, membership_active,
        referrer_not_deleted, reward_granted
    ], lambda holds: NOT holds))::INTEGER AS failed_rules,
    valid_rewarded
FROM validated
