SELECT *
FROM invoice_links
QUALIFY invoice_number IS NULL OR id = min(id) OVER (PARTITION BY receipt_id, invoice_number)
