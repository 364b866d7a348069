WITH picked AS (
    SELECT row_pos, file_name, outcome,
        sound[list_position(names, 'referral_at')] AS referral_at,
        sound[list_position(names, 'referral_id')] AS referral_id,
        sound[list_position(names, 'referee_id')] AS referee_id,
        sound[list_position(names, 'referee_name')] AS referee_name,
        sound[list_position(names, 'referee_phone')] AS referee_phone,
        sound[list_position(names, 'referral_reward_id')] AS referral_reward_id,
        sound[list_position(names, 'referral_source')] AS referral_source,
        sound[list_position(names, 'referrer_id')] AS referrer_id,
        sound[list_position(names, 'transaction_id')] AS transaction_id,
        sound[list_position(names, 'updated_at')] AS updated_at,
        sound[list_position(names, 'user_referral_status_id')] AS user_referral_status_id
    FROM (SELECT *, CASE WHEN outcome IN ('ok', 'short') THEN fields END AS sound FROM delivered_lines)
    WHERE outcome NOT IN ('header', 'empty')
)
SELECT row_pos, file_name, outcome,
    @text(referral_at) AS referral_at,
    @text(referral_id) AS referral_id,
    @text(referee_id) AS referee_id,
    @text(referee_name) AS referee_name,
    @text(referee_phone) AS referee_phone,
    @text(referral_reward_id) AS referral_reward_id,
    @text(referral_source) AS referral_source,
    @text(referrer_id) AS referrer_id,
    @text(transaction_id) AS transaction_id,
    @text(updated_at) AS updated_at,
    @text(user_referral_status_id) AS user_referral_status_id
FROM picked
