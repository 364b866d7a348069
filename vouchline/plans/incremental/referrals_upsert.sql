SELECT * EXCLUDE (batch_no, row_pos), batch_no,
    CASE WHEN referral_id NOT IN (SELECT referral_id FROM current_referrals) THEN 'inserted'
        WHEN batch_no > 0 THEN 'updated' ELSE 'kept' END AS action
FROM final_versions
