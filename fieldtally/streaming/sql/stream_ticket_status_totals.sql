WITH versions AS ${valid_receipts}
SELECT supplier_duns, submission_source, ticket_status,
       count(*) AS ticket_count, sum(total_amount)::DECIMAL(22, 2) AS ticket_amount
FROM ${merged_tickets versions newest}
GROUP BY ALL
