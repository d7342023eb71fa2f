SELECT * FROM ${ticket_resubmissions} WHERE ticket_number IS NOT NULL
