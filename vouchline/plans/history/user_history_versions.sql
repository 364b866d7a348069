WITH kept AS (
    SELECT user_id, id,
        struct_pack(name, phone_number, homeclub, timezone_homeclub, membership_expired_date, is_deleted) AS details
    FROM typed_user_logs WHERE user_id IS NOT NULL AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, id ORDER BY row_pos) = 1
),
marked AS (SELECT *, details IS DISTINCT FROM lag(details) OVER (PARTITION BY user_id ORDER BY id) AS starts FROM kept),
numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY id) AS place FROM marked),
versions AS (SELECT user_id, place, details, min(id) AS from_id, count(*) AS saves FROM numbered GROUP BY ALL)
SELECT user_id, place::INTEGER AS version_no, from_id,
    lead(from_id) OVER (PARTITION BY user_id ORDER BY place) AS to_id,
    to_id IS NULL AS is_current, saves, details.*
FROM versions
