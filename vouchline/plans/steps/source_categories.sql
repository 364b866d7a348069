SELECT DISTINCT row_pos, referral_source, lead_source_category, referral_source_category
FROM joined_versions WHERE batch_no = 0
