WITH versions AS (
    SELECT DISTINCT ON (receipt_id, last_action_timestamp) *
    FROM (FROM tickets UNION ALL BY NAME FROM ${valid_receipts})
    ORDER BY arrival NULLS FIRST
)
SELECT receipt_id, last_action_timestamp AS valid_from, lead(last_action_timestamp) OVER history AS valid_to,
       rank() OVER history::INT AS version_no, ticket_status, total_amount, invoice_number
FROM versions
WINDOW history AS (PARTITION BY receipt_id ORDER BY last_action_timestamp)
