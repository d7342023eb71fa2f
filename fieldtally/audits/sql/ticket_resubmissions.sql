SELECT *, count(*) OVER same_number AS cnt,
       rank() OVER (same_number ORDER BY ticket_created_timestamp NULLS FIRST, receipt_id)::INT AS created_order
FROM tickets
WINDOW same_number AS (PARTITION BY ticket_number)
QUALIFY cnt >= 2
