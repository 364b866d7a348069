WITH saves AS (SELECT @number(user_log_id) AS id, min(@instant(saved_at)) AS save_time FROM user_log_saves GROUP BY 1),
held AS (
    SELECT r.row_pos AS referral_pos, u.*
    FROM typed_user_referrals r JOIN typed_user_logs u ON u.user_id = r.referrer_id JOIN saves s ON s.id = u.id
    WHERE save_time <= referral_at
    QUALIFY row_number() OVER (PARTITION BY r.row_pos ORDER BY u.id DESC, u.row_pos) = 1
),
today AS (
    SELECT referral_details_id, referrer_id, h.row_pos AS user_log_pos, is_business_logic_valid AS valid_today
    FROM validated v LEFT JOIN held h ON h.referral_pos = v.row_pos
),
own_referrers AS (SELECT * REPLACE (row_pos::VARCHAR AS referrer_id) FROM typed_user_referrals),
-- The usual report, once each referral has a referrer of its own whose only row is the one that held.
at_the_time AS (
    WITH typed_user_referrals AS (FROM own_referrers),
    typed_user_logs AS (SELECT * REPLACE (referral_pos::VARCHAR AS user_id) FROM held),
    @report_stages
    FROM report
)
SELECT a.* REPLACE (t.referrer_id AS referrer_id), user_log_pos, valid_today
FROM at_the_time a JOIN today t USING (referral_details_id)
