WITH versions AS (
    FROM tickets UNION ALL BY NAME FROM ${valid_receipts} SEMI JOIN ${weekly_requests} ON ${is_requested}
)
SELECT * FROM ${merged_tickets versions newest}
