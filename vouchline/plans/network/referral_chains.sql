WITH RECURSIVE arrows AS (SELECT * FROM current_referrals WHERE referrer_id <> referee_id),
sponsored AS (
    SELECT referee_id AS person_id, first(referrer_id ORDER BY referral_at NULLS LAST, referral_id) AS sponsor_id
    FROM arrows GROUP BY 1
),
people AS (
    SELECT * FROM (SELECT referrer_id AS person_id FROM arrows UNION SELECT referee_id FROM arrows)
    LEFT JOIN sponsored USING (person_id)
),
chains(person_id, chain) AS (
    SELECT person_id, [person_id] FROM people WHERE sponsor_id IS NULL
    UNION ALL
    SELECT s.person_id, list_append(chain, s.person_id) FROM chains c JOIN sponsored s ON s.sponsor_id = c.person_id
),
downlines AS (
    SELECT person_id, count(*) - 1 AS downline FROM (SELECT unnest(chain) AS person_id FROM chains) GROUP BY 1
)
SELECT person_id, sponsor_id, chain[1] AS root_id, (len(chain) - 1)::INTEGER AS depth, downline
FROM people LEFT JOIN chains USING (person_id) LEFT JOIN downlines USING (person_id)
