WITH followed AS (
    SELECT referral_id, @month(referral_at) AS cohort_month,
        date_diff('month', any_value(referral_at), min(transaction_at)) AS took
    FROM current_referrals r
    LEFT JOIN (
        SELECT * FROM typed_paid_transactions
        WHERE @tidy(transaction_status) = 'Paid' AND @tidy(transaction_type) = 'New'
    ) t ON t.transaction_id = r.transaction_id AND transaction_at > referral_at
    WHERE referral_at IS NOT NULL GROUP BY 1, 2
),
offsets AS (
    SELECT cohort_month, 0 AS months_after, count(*) FILTER (took = 0) AS converted FROM followed GROUP BY 1
    UNION ALL
    SELECT cohort_month, took::INTEGER, count(*) FROM followed WHERE took > 0 GROUP BY ALL
)
SELECT cohort_month, months_after, cohort_size, converted,
    sum(converted) OVER (PARTITION BY cohort_month ORDER BY months_after) / cohort_size AS cumulative_rate
FROM offsets JOIN (SELECT cohort_month, count(*) AS cohort_size FROM followed GROUP BY ALL) USING (cohort_month)
