SELECT supplier, ${utc_period $1 ticket_created_timestamp} AS $1,
       ticket_created_name, if(ticket_created_name IS NULL, 0, count(*)) AS cn,
       ticket_created_email, if(ticket_created_email IS NULL, 0, count(*)) AS ce
FROM tickets
WHERE submission_source <> 'AUTO'
GROUP BY supplier, $1, ticket_created_name, ticket_created_email
