SELECT 'data_profiling' AS output_name, 1 AS run_order,
    'table_name,column_name,data_type,total_rows,null_count,null_percentage,populated_pct,distinct_count,'
        || 'min_value,max_value,sample_value' AS header,
    count(*) AS row_count, 3 * count(*) FILTER (filled = 0) AS empty_cells
FROM (SELECT count(value) AS filled FROM source_columns LEFT JOIN cells USING (table_name, column_name)
    GROUP BY table_name, column_name)
UNION ALL
SELECT 'referral_report', 2,
    'referral_details_id,referral_id,referral_source,referral_source_category,referral_at,referrer_id,'
        || 'referrer_name,referrer_phone_number,referrer_homeclub,referee_id,referee_name,referee_phone,'
        || 'referral_status,num_reward_days,transaction_id,transaction_status,transaction_at,'
        || 'transaction_location,transaction_type,updated_at,reward_granted_at,is_business_logic_valid',
    count(*), coalesce(sum(list_sum([*COLUMNS(*)])), 0)::BIGINT
FROM (SELECT (COLUMNS(*) IS NULL)::INTEGER FROM report)
