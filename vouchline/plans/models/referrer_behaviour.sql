SELECT referrer_id, ln(count(*)) AS log_rows, avg(is_successful::INTEGER) AS success_share,
    avg((NOT is_business_logic_valid)::INTEGER) AS invalid_share
FROM validated WHERE referrer_id IS NOT NULL GROUP BY ALL
