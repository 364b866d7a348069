WITH tidied AS (SELECT * REPLACE (@tidy(referral_status) AS referral_status) FROM report)
SELECT referral_details_id, is_business_logic_valid, referral_status,
    (row_number() OVER (stratum ORDER BY sha256(referral_details_id::VARCHAR)))::INTEGER AS sample_rank,
    count(*) OVER stratum AS stratum_rows, referral_id, referrer_id, num_reward_days
FROM tidied
WINDOW stratum AS (PARTITION BY is_business_logic_valid, referral_status)
QUALIFY sample_rank <= 20
