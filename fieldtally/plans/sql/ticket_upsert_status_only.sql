SELECT * FROM ${loaded_tickets opening}
