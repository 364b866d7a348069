WITH strict AS (
    SELECT * EXCLUDE (batch_no, fallback, row_pos, passes_all_options)
        REPLACE (passes_all_options AS is_business_logic_valid)
    FROM printed_versions WHERE batch_no = 0 AND fallback
),
collapsed AS (SELECT min(referral_details_id) AS first_id, * EXCLUDE (referral_details_id) FROM strict GROUP BY ALL)
SELECT 100 + row_number() OVER (ORDER BY first_id) AS referral_details_id, * EXCLUDE (first_id) FROM collapsed
