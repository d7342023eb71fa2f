WITH lines AS (
    SELECT DISTINCT t.* REPLACE (link.invoice_number AS invoice_number)
    FROM tickets t LEFT JOIN invoice_links link ON link.receipt_id = t.receipt_id AND link.invoice_number IS NOT NULL
)
SELECT supplier, buyer, invoice_number, receipt_id,
       CASE WHEN i.invoice_number IS NULL THEN 'ticket_only'
            WHEN receipt_id IS NULL THEN 'invoice_only'
            ELSE 'matched' END AS match_status,
       ticket_number, ticket_status, total_amount AS ticket_amount,
       status AS invoice_status, invoice_date, amount AS invoice_amount
FROM lines FULL JOIN invoices i USING (supplier, buyer, invoice_number)
