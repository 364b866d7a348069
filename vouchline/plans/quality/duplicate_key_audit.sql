WITH marked AS (
    SELECT *, column_name = CASE table_name WHEN 'user_referrals' THEN 'referral_id'
        WHEN 'paid_transactions' THEN 'transaction_id' ELSE 'id' END AS is_key
    FROM cells JOIN source_columns USING (table_name, column_name)
),
keyed AS (
    SELECT table_name, row_pos, CASE kind WHEN 'number' THEN (@number(value))::VARCHAR ELSE value END AS key_value
    FROM marked WHERE is_key
    QUALIFY key_value IS NOT NULL AND count(*) OVER (PARTITION BY table_name, key_value) > 1
),
compared AS (SELECT * FROM keyed JOIN marked USING (table_name, row_pos) WHERE NOT is_key),
contents AS (SELECT table_name, key_value, row_pos, list(value ORDER BY place) AS content FROM compared GROUP BY ALL),
differing AS (
    SELECT table_name, key_value, string_agg(column_name, ',' ORDER BY place) AS names
    FROM (SELECT table_name, key_value, column_name, place FROM compared
        GROUP BY ALL HAVING count(DISTINCT [value]) > 1)
    GROUP BY ALL
)
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT content) AS variant_count,
    coalesce(any_value(names), '') AS differing_columns, min(row_pos) AS first_pos
FROM contents LEFT JOIN differing USING (table_name, key_value) GROUP BY ALL
