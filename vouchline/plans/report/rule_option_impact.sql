WITH outcomes AS (
    SELECT plain.is_business_logic_valid AS was_valid,
        unnest(['order', 'patterns', 'zone_fallback', 'all']) AS option_name,
        unnest([
            plain.valid_rewarded AND plain.is_after OR plain.valid_unrewarded,
            plain.is_business_logic_valid AND NOT plain.has_violation,
            borrowed.is_business_logic_valid,
            borrowed.passes_all_options
        ]) AS is_valid
    FROM validated plain
    JOIN printed_versions borrowed USING (referral_details_id)
    WHERE borrowed.batch_no = 0 AND borrowed.fallback
)
SELECT option_name,
    count(*) FILTER (was_valid AND is_valid) AS stay_valid,
    count(*) FILTER (NOT was_valid AND NOT is_valid) AS stay_invalid,
    count(*) FILTER (NOT was_valid AND is_valid) AS become_valid,
    count(*) FILTER (was_valid AND NOT is_valid) AS become_invalid
FROM (VALUES ('order'), ('patterns'), ('zone_fallback'), ('all')) listed(option_name)
LEFT JOIN outcomes USING (option_name)
GROUP BY ALL
