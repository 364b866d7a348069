SELECT row_pos, transaction_at, timezone_transaction, timezone(z.name, timezone('UTC', transaction_at)) AS local_at
FROM typed_paid_transactions LEFT JOIN pg_timezone_names() z ON z.name = timezone_transaction
