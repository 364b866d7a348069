SELECT row_pos, timezone_referrer, timezone_transaction, timezone_lead, zone_name, local_referral_at
FROM local_versions WHERE batch_no = 0 AND fallback
