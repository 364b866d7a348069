SELECT @tidy(v.referral_source) AS referral_source, @tidy(v.referral_source_category) AS referral_source_category,
    count(DISTINCT referral_id) AS referred,
    count(DISTINCT referral_id) FILTER (has_transaction) AS with_transaction,
    count(DISTINCT referral_id) FILTER (is_paid AND is_new_transaction) AS paid_new,
    count(DISTINCT referral_id) FILTER (is_paid AND is_new_transaction AND is_successful) AS successful,
    count(DISTINCT referral_id) FILTER (valid_rewarded) AS validly_rewarded,
    validly_rewarded / referred AS conversion
FROM validated v WHERE referral_id IS NOT NULL GROUP BY 1, 2
