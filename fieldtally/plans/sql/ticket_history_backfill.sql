WITH versions AS (FROM ${valid_receipts} SEMI JOIN ${monthly_requests} ON ${is_requested})
SELECT * FROM ${merged_tickets versions newest}
