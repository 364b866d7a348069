WITH RECURSIVE arrows AS (SELECT referrer_id AS a, referee_id AS b FROM current_referrals WHERE a <> b),
reached(origin, person_id) AS (
    SELECT DISTINCT a, b FROM arrows
    UNION
    SELECT origin, b FROM reached JOIN arrows ON a = person_id
),
members AS (
    SELECT there.person_id, min(there.origin) AS circle_id
    FROM reached there JOIN reached back ON back.origin = there.person_id AND back.person_id = there.origin
    GROUP BY 1
),
inside AS (
    SELECT t.circle_id, count(*) AS inner_referrals
    FROM arrows JOIN members t ON t.person_id = a JOIN members h ON h.person_id = b AND h.circle_id = t.circle_id
    GROUP BY 1
)
SELECT person_id, circle_id, count(*) OVER (PARTITION BY circle_id) AS circle_size, inner_referrals
FROM members JOIN inside USING (circle_id)
