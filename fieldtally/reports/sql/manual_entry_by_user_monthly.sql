SELECT * FROM ${manual_tickets_per_creator month}
