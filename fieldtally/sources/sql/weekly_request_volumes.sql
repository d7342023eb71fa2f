SELECT * FROM ${request_volumes weekly_requests}
