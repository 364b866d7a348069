SELECT user_id AS referrer_id, name AS referrer_name, phone_number AS referrer_phone_number,
    homeclub AS referrer_homeclub, timezone_homeclub AS timezone_referrer,
    membership_expired_date AS referrer_membership_expired, is_deleted AS referrer_is_deleted
FROM current_user_rows
