WITH keyed AS (FROM invoice_log WHERE invoice_number IS NOT NULL AND supplier IS NOT NULL AND buyer IS NOT NULL)
SELECT * FROM ${merged_invoices keyed}
