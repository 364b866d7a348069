current_user_rows AS (
    SELECT * FROM typed_user_logs
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY id DESC NULLS LAST, row_pos) = 1
),
current_lead_rows AS (
    SELECT * FROM typed_lead_log
    QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY id DESC NULLS LAST, row_pos) = 1
),
current_log_rows AS (
    SELECT * FROM typed_user_referral_logs
    QUALIFY row_number() OVER (PARTITION BY user_referral_id ORDER BY created_at DESC NULLS LAST, row_pos) = 1
),
current_referrals AS (
    SELECT * FROM typed_user_referrals WHERE referral_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY referral_id ORDER BY updated_at DESC NULLS LAST, row_pos) = 1
),
referral_versions AS (
    SELECT 0 AS batch_no, * FROM typed_user_referrals
    UNION ALL BY NAME
    SELECT * FROM typed_user_referral_updates
),
final_versions AS (
    SELECT * FROM referral_versions WHERE referral_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY referral_id ORDER BY updated_at DESC NULLS LAST, batch_no, row_pos) = 1
),
joined_versions AS (
    SELECT r.*, s.row_pos AS status_pos, w.row_pos AS reward_pos, t.row_pos AS transaction_pos,
        s.description AS referral_status,
        try_cast(regexp_extract(w.reward_value, '[0-9]+') AS BIGINT) AS num_reward_days,
        t.* EXCLUDE (row_pos, transaction_id),
        g.row_pos AS log_pos, g.is_reward_granted, g.created_at AS reward_granted_at,
        u.name AS referrer_name, u.phone_number AS referrer_phone_number, u.homeclub AS referrer_homeclub,
        u.timezone_homeclub AS timezone_referrer, u.membership_expired_date AS referrer_membership_expired,
        u.is_deleted AS referrer_is_deleted,
        l.source_category AS lead_source_category, l.timezone_location AS timezone_lead,
        CASE r.referral_source WHEN 'User Sign Up' THEN 'Online' WHEN 'Draft Transaction' THEN 'Offline'
            WHEN 'Lead' THEN l.source_category END AS referral_source_category
    FROM referral_versions r
    LEFT JOIN typed_user_referral_statuses s ON s.id = r.user_referral_status_id
    LEFT JOIN typed_referral_rewards w ON w.id = r.referral_reward_id
    LEFT JOIN typed_paid_transactions t ON t.transaction_id = r.transaction_id
    LEFT JOIN current_log_rows g ON g.user_referral_id = r.referral_id
    LEFT JOIN current_user_rows u ON u.user_id = r.referrer_id
    LEFT JOIN current_lead_rows l ON l.lead_id = r.referee_id
),
-- Every joined row twice: without and with the zone fallback.
zoned_versions AS (
    SELECT *, false AS fallback, timezone_referrer AS zone_name FROM joined_versions
    UNION ALL
    SELECT *, true, coalesce(timezone_referrer, timezone_transaction, timezone_lead) FROM joined_versions
),
local_versions AS (
    SELECT v.*,
        timezone(z.name, timezone('UTC', referral_at)) AS local_referral_at,
        timezone(z.name, timezone('UTC', updated_at)) AS local_updated_at,
        timezone(z.name, timezone('UTC', reward_granted_at)) AS local_reward_granted_at,
        timezone(t.name, timezone('UTC', transaction_at)) AS local_transaction_at
    FROM zoned_versions v
    LEFT JOIN pg_timezone_names() z ON z.name = zone_name
    LEFT JOIN pg_timezone_names() t ON t.name = coalesce(timezone_transaction, zone_name)
),
ruled_versions AS (
    SELECT *,
        coalesce(num_reward_days > 0, false) AS has_reward,
        coalesce(@tidy(referral_status) = 'Berhasil', false) AS is_successful,
        coalesce(@tidy(referral_status) IN ('Menunggu', 'Tidak Berhasil'), false) AS is_pending_or_failed,
        transaction_id IS NOT NULL AS has_transaction,
        coalesce(@tidy(transaction_status) = 'Paid', false) AS is_paid,
        coalesce(@tidy(transaction_type) = 'New', false) AS is_new_transaction,
        coalesce(@month(local_transaction_at) = @month(local_referral_at), false) AS same_month,
        coalesce(referrer_membership_expired >= local_referral_at::DATE, false) AS membership_active,
        referrer_is_deleted IS FALSE AS referrer_not_deleted,
        is_reward_granted IS TRUE AS reward_granted,
        coalesce(transaction_at > referral_at, false) AS is_after,
        coalesce(transaction_at < referral_at, false) AS is_before
    FROM local_versions
),
validated_versions AS (
    SELECT *,
        100 + row_number() OVER (
            PARTITION BY batch_no, fallback ORDER BY row_pos, status_pos, reward_pos, transaction_pos
        ) AS referral_details_id,
        has_reward AND is_successful AND has_transaction AND is_paid AND is_new_transaction AND same_month
            AND membership_active AND referrer_not_deleted AND reward_granted AS valid_rewarded,
        is_pending_or_failed AND NOT has_reward AS valid_unrewarded,
        valid_rewarded OR valid_unrewarded AS is_business_logic_valid,
        CASE WHEN has_reward THEN NOT is_successful OR NOT has_transaction ELSE is_paid OR is_successful END
            OR is_before AS has_violation
    FROM ruled_versions
),
printed_versions AS (
    SELECT batch_no, fallback, row_pos,
        (valid_rewarded AND is_after OR valid_unrewarded) AND NOT has_violation AS passes_all_options,
        referral_details_id, referral_id, @title(referral_source) AS referral_source,
        @title(referral_source_category) AS referral_source_category, @printed(local_referral_at) AS referral_at,
        referrer_id, referrer_name, referrer_phone_number, referrer_homeclub, referee_id, referee_name,
        referee_phone, @title(referral_status) AS referral_status, num_reward_days, transaction_id,
        @title(transaction_status) AS transaction_status, @printed(local_transaction_at) AS transaction_at,
        transaction_location, @title(transaction_type) AS transaction_type,
        @printed(local_updated_at) AS updated_at, @printed(local_reward_granted_at) AS reward_granted_at,
        is_business_logic_valid
    FROM validated_versions
),
validated AS (SELECT * FROM validated_versions WHERE batch_no = 0 AND NOT fallback),
report AS (
    SELECT * EXCLUDE (batch_no, fallback, row_pos, passes_all_options)
    FROM printed_versions WHERE batch_no = 0 AND NOT fallback
),
column_counts AS (
    SELECT table_name, column_name, count(row_pos) AS total_rows, count(row_pos) - count(value) AS null_count,
        count(DISTINCT value) AS distinct_count, min(value) AS min_value, max(value) AS max_value,
        arg_min(value, row_pos) AS sample_value
    FROM source_columns LEFT JOIN cells USING (table_name, column_name)
    GROUP BY ALL
),
profile AS (
    SELECT table_name, column_name, 'string (raw CSV)' AS data_type, total_rows, null_count,
        coalesce(round_even(10000 * null_count / nullif(total_rows, 0), 0) / 100, 0) AS null_percentage,
        coalesce(round_even(10000 * (total_rows - null_count) / nullif(total_rows, 0), 0) / 100, 0) AS populated_pct,
        distinct_count, min_value, max_value, sample_value
    FROM column_counts
),
split_lines AS (
    SELECT *, min(row_pos) OVER same_file AS header_pos,
        string_split(regexp_replace(arg_min(line_text, row_pos) OVER same_file, '^\x{FEFF}', ''), ',') AS names,
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
        ) AS fields
    FROM referral_csv_lines WINDOW same_file AS (PARTITION BY file_name)
),
delivered_lines AS (
    SELECT *, CASE WHEN row_pos = header_pos THEN 'header' WHEN line_text = '' THEN 'empty'
        WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN 'bad_quotes'
        WHEN len(fields) > len(names) THEN 'too_long' WHEN len(fields) < len(names) THEN 'short'
        ELSE 'ok' END AS outcome
    FROM split_lines
)
