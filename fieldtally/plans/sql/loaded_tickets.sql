WITH versions AS (FROM tickets UNION ALL BY NAME FROM ${valid_receipts})
SELECT * FROM ${merged_tickets versions $1}
