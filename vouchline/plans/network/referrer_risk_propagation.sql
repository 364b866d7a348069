WITH RECURSIVE referrers AS MATERIALIZED (
    SELECT referrer_id, avg((NOT is_business_logic_valid)::INTEGER) AS own_risk
    FROM report WHERE referrer_id IS NOT NULL GROUP BY ALL
),
arrows AS (
    SELECT referrer_id AS a, referee_id AS b FROM report WHERE a <> b AND b IN (SELECT referrer_id FROM referrers)
),
links AS MATERIALIZED (SELECT a, b FROM arrows UNION SELECT b, a FROM arrows),
scores(step, referrer_id, neighbours, risk) AS (
    SELECT 0, referrer_id, 0::BIGINT, own_risk FROM referrers
    UNION ALL
    SELECT step + 1, r.referrer_id, count(*), own_risk / 2 + avg(risk) / 2
    FROM scores s JOIN links ON a = s.referrer_id JOIN referrers r ON r.referrer_id = b
    WHERE step < 10 GROUP BY step, r.referrer_id, own_risk
)
SELECT referrer_id, coalesce(neighbours, 0) AS neighbours, own_risk, coalesce(risk, own_risk) AS risk
FROM referrers LEFT JOIN (SELECT * FROM scores WHERE step = 10) USING (referrer_id)
