WITH RECURSIVE held AS (
    SELECT DISTINCT user_id, phone_number FROM typed_user_logs WHERE user_id IS NOT NULL AND phone_number IS NOT NULL
),
spokes AS (SELECT user_id AS a, min(user_id) OVER (PARTITION BY phone_number) AS b FROM held QUALIFY a <> b),
links AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
reached(origin, user_id) AS (
    SELECT a, a FROM links GROUP BY a HAVING a < min(b)
    UNION
    SELECT origin, b FROM reached JOIN links ON a = user_id WHERE b > origin
),
members AS (SELECT user_id, min(origin) AS person FROM reached GROUP BY ALL),
people AS (
    SELECT person,
        first(user_id ORDER BY is_deleted IS NOT FALSE, membership_expired_date DESC NULLS LAST, user_id)
            AS surviving_user_id,
        count(DISTINCT user_id) AS accounts, count(DISTINCT held.phone_number) AS phones
    FROM members JOIN current_user_rows USING (user_id) JOIN held USING (user_id) GROUP BY person
)
SELECT user_id, surviving_user_id, accounts, phones FROM members JOIN people USING (person)
