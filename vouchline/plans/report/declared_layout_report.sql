WITH usual AS (SELECT referral_details_id, is_business_logic_valid AS valid_by_default FROM report),
members AS (
    SELECT t.* REPLACE (
        coalesce(t.membership_expired_date, @month_first(r.membership_expired_date)) AS membership_expired_date
    ) FROM typed_user_logs t JOIN user_logs r USING (row_pos)
),
referrals AS (
    SELECT t.* REPLACE (
        coalesce(t.referral_at, @day_first(r.referral_at)) AS referral_at,
        coalesce(t.updated_at, @day_first(r.updated_at)) AS updated_at
    ) FROM typed_user_referrals t JOIN user_referrals r USING (row_pos)
),
payments AS (
    SELECT t.* REPLACE (coalesce(t.transaction_at, @day_first(r.transaction_at)) AS transaction_at)
    FROM typed_paid_transactions t JOIN paid_transactions r USING (row_pos)
),
decisions AS (
    SELECT t.* REPLACE (coalesce(t.created_at, @day_first(r.created_at)) AS created_at)
    FROM typed_user_referral_logs t JOIN user_referral_logs r USING (row_pos)
),
recovered AS (
    WITH typed_user_logs AS (FROM members), typed_user_referrals AS (FROM referrals),
    typed_paid_transactions AS (FROM payments), typed_user_referral_logs AS (FROM decisions),
    @report_stages
    FROM report
)
SELECT * FROM recovered JOIN usual USING (referral_details_id)
