SELECT NULL::BIGINT AS log_id, * FROM tickets
UNION ALL BY NAME
SELECT *, TIMESTAMPTZ '2026-06-01 00:00:00+00' AS created_at FROM ticket_log
