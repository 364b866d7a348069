WITH listed AS (
    SELECT *, [
        'referral_at', 'referral_id', 'referee_id', 'referee_name', 'referee_phone', 'referral_reward_id',
        'referral_source', 'referrer_id', 'transaction_id', 'updated_at', 'user_referral_status_id'
    ] AS expected
    FROM delivered_lines
)
SELECT file_name, names = expected AS header_matches,
    coalesce(array_to_string(list_filter(expected, lambda n: NOT list_contains(names, n)), ','), '') AS absent_columns,
    coalesce(array_to_string(list_filter(names, lambda n: NOT list_contains(expected, n)), ','), '') AS extra_columns,
    count(*) FILTER (outcome = 'ok') AS ok_lines, count(*) FILTER (outcome = 'short') AS short_lines,
    count(*) FILTER (outcome IN ('bad_quotes', 'too_long')) AS rejected_lines,
    count(*) FILTER (outcome = 'empty') AS empty_lines
FROM listed GROUP BY file_name, names, expected
