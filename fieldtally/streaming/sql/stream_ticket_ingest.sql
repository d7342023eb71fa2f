SELECT * FROM ${loaded_tickets newest}
