SELECT r.row_pos, referee_id, source_category AS lead_source_category, timezone_location AS timezone_lead
FROM typed_user_referrals r LEFT JOIN current_lead_rows l ON lead_id = referee_id
