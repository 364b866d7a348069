SELECT count(*) FILTER (is_business_logic_valid) AS valid_count,
    count(*) FILTER (NOT is_business_logic_valid) AS invalid_count, count(*) AS total
FROM validated
