WITH RECURSIVE ties AS (
    SELECT DISTINCT receipt_id, supplier, buyer, link.invoice_number
    FROM tickets JOIN invoice_links link USING (receipt_id)
    WHERE supplier IS NOT NULL AND buyer IS NOT NULL AND link.invoice_number <> ''
), reached(receipt_id, origin) AS (
    SELECT receipt_id, receipt_id FROM ties
    UNION
    SELECT there.receipt_id, origin
    FROM reached JOIN ties here USING (receipt_id) JOIN ties there USING (supplier, buyer, invoice_number)
), members AS (
    SELECT receipt_id, min(origin) AS cluster_id FROM reached GROUP BY ALL
), ticket_side AS (
    SELECT cluster_id, supplier, buyer, count(*) AS ticket_count, sum(total_amount)::DECIMAL(22, 2) AS ticket_amount
    FROM members JOIN tickets USING (receipt_id)
    GROUP BY ALL
), invoice_side AS (
    SELECT cluster_id, count(*) AS invoice_count, count(i.invoice_number) AS stored_invoice_count,
           sum(amount)::DECIMAL(22, 2) AS invoice_amount
    FROM (SELECT DISTINCT cluster_id, supplier, buyer, invoice_number FROM members JOIN ties USING (receipt_id))
    LEFT JOIN invoices i USING (supplier, buyer, invoice_number)
    GROUP BY ALL
)
SELECT cluster_id, supplier, buyer, ticket_count, invoice_count, stored_invoice_count, ticket_amount, invoice_amount
FROM ticket_side JOIN invoice_side USING (cluster_id)
