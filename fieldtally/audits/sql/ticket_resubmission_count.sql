SELECT nullif(count(*) - count(DISTINCT [ticket_number]), 0) AS resubmission_count FROM tickets
