WITH collapsed AS (
    SELECT min(referral_details_id) AS first_id, * EXCLUDE (referral_details_id), count(*) AS copies
    FROM report GROUP BY ALL
)
SELECT 100 + row_number() OVER (ORDER BY first_id) AS referral_details_id, * EXCLUDE (first_id) FROM collapsed
