SELECT DISTINCT ON (invoice_number, status) *, 1 AS rn
FROM invoice_log
ORDER BY ingested_at DESC NULLS LAST, log_id DESC
