SELECT referral_details_id, NOT is_business_logic_valid AS is_invalid
FROM validated WHERE referral_at >= TIMESTAMP '2026-03-01'
