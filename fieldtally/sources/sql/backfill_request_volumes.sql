SELECT * FROM ${request_volumes monthly_requests}
