SELECT DISTINCT ON (ticket_number) *, 1 AS rn
FROM ticket_log
ORDER BY ingested_at DESC NULLS LAST, log_id DESC
