WITH statuses AS (
    SELECT id, first(@tidy(description) ORDER BY row_pos) AS status FROM typed_user_referral_statuses GROUP BY id
)
SELECT referral_id, if(status = 'Menunggu', 'pending', 'holdout') AS role,
    CASE status WHEN 'Berhasil' THEN true WHEN 'Tidak Berhasil' THEN false END AS succeeded
FROM current_referrals JOIN statuses ON id = user_referral_status_id
WHERE status = 'Menunggu' AND referral_at IS NOT NULL OR succeeded IS NOT NULL AND referral_at >= TIMESTAMP '2026-03-01'
