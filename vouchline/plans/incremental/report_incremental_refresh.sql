SELECT * EXCLUDE (batch_no, fallback, row_pos, passes_all_options, referral_details_id), batch_no
FROM printed_versions SEMI JOIN final_versions USING (batch_no, row_pos)
WHERE NOT fallback
