WITH kept AS (
    SELECT lead_id, id, @tidy(current_status) AS to_status FROM typed_lead_log
    WHERE lead_id IS NOT NULL AND id IS NOT NULL AND current_status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lead_id, id ORDER BY row_pos) = 1
),
moves AS (
    SELECT *, lag(to_status) OVER (PARTITION BY lead_id ORDER BY id) AS from_status FROM kept
    QUALIFY from_status <> to_status
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT lead_id) AS leads,
    count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share
FROM moves GROUP BY 1, 2
