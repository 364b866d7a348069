SELECT * EXCLUDE (batch_no, fallback, passes_all_options, referral_details_id)
FROM printed_versions WHERE batch_no = 0 AND NOT fallback
