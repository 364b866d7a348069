WITH sales AS (
    SELECT t.*, timezone(z.name, timezone('UTC', transaction_at)) AS local_at,
        transaction_id IN (SELECT transaction_id FROM current_referrals) AS is_referred
    FROM typed_paid_transactions t LEFT JOIN pg_timezone_names() z ON z.name = timezone_transaction
    WHERE transaction_id IS NOT NULL AND @tidy(transaction_status) = 'Paid' AND @tidy(transaction_type) = 'New'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY row_pos) = 1
)
SELECT transaction_location, coalesce(@month(local_at), 'unknown') AS month, count(*) AS transactions,
    count(*) FILTER (is_referred) AS referred, referred / transactions AS referred_share
FROM sales GROUP BY 1, 2
