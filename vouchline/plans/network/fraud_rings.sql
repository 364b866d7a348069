WITH RECURSIVE held AS (
    SELECT DISTINCT referrer_id, unnest(['phone', 'payment']) AS kind, unnest([referee_phone, transaction_id]) AS value
    FROM current_referrals WHERE referrer_id IS NOT NULL
),
spokes AS (
    SELECT DISTINCT referrer_id AS a, min(referrer_id) OVER (PARTITION BY kind, value) AS b
    FROM held WHERE value IS NOT NULL QUALIFY a <> b
),
links AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
reached(origin, referrer_id) AS (
    SELECT a, a FROM links GROUP BY a HAVING a < min(b)
    UNION
    SELECT origin, b FROM reached JOIN links ON a = referrer_id WHERE b > origin
),
members AS (SELECT referrer_id, min(origin) AS ring_id FROM reached GROUP BY ALL)
SELECT referrer_id, ring_id, count(*) OVER ring AS ring_size, (sum(count(*)) OVER ring)::BIGINT AS ring_referrals
FROM members JOIN current_referrals USING (referrer_id)
GROUP BY referrer_id, ring_id
WINDOW ring AS (PARTITION BY ring_id)
