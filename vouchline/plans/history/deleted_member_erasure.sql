WITH gone AS (
    SELECT user_id, phone_number FROM typed_user_logs
    WHERE user_id IN (SELECT user_id FROM current_user_rows WHERE is_deleted)
),
people AS (
    SELECT 'user_logs' AS table_name, row_pos, user_id AS person_id, name, phone_number AS phone FROM typed_user_logs
    UNION ALL SELECT 'user_referrals', row_pos, referee_id, referee_name, referee_phone FROM typed_user_referrals
    UNION ALL SELECT 'user_referral_updates', row_pos, referee_id, referee_name, referee_phone
    FROM typed_user_referral_updates
),
marked AS (
    SELECT *, (person_id IN (SELECT user_id FROM gone)
        OR table_name <> 'user_logs' AND phone IN (SELECT phone_number FROM gone)) IS TRUE AS erased
    FROM people
)
SELECT * REPLACE (CASE WHEN NOT erased THEN name END AS name, CASE WHEN NOT erased THEN phone END AS phone) FROM marked
