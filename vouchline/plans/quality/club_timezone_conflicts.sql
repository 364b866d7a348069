WITH pooled AS (
    SELECT homeclub AS spelling, timezone_homeclub AS zone_name FROM typed_user_logs
    UNION ALL SELECT transaction_location, timezone_transaction FROM typed_paid_transactions
    UNION ALL SELECT preferred_location, timezone_location FROM typed_lead_log
),
counted AS (
    SELECT upper(@strip(spelling)) AS club, zone_name, count(*) AS row_count
    FROM pooled WHERE spelling IS NOT NULL GROUP BY ALL
),
usual AS (
    SELECT club, first(zone_name ORDER BY row_count DESC, zone_name) AS usual_zone
    FROM counted WHERE @known(zone_name) GROUP BY ALL
)
SELECT club, zone_name,
    CASE WHEN zone_name IS NULL THEN 'missing' WHEN @known(zone_name) THEN 'conflict' ELSE 'unknown' END AS problem,
    usual_zone, row_count, (sum(row_count) OVER (PARTITION BY club))::BIGINT AS club_rows
FROM counted LEFT JOIN usual USING (club)
QUALIFY zone_name IS NULL OR zone_name IS DISTINCT FROM usual_zone
