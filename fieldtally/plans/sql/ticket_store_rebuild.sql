WITH versions AS (FROM ${archived_receipts} WHERE len(${ticket_violations}) = 0)
SELECT * FROM ${merged_tickets versions newest}
