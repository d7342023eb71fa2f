SELECT supplier, submission_source, count(*) AS approved_count, count(billed_at) AS invoiced_count,
       avg(${whole_days service_date_to billed_at}) AS avg_service_to_invoice_days,
       avg(${whole_days approved_timestamp billed_at}) AS avg_approval_to_invoice_days
FROM (
    SELECT *, (SELECT min(i.invoice_date)
               FROM invoice_links l JOIN invoices i USING (invoice_number)
               WHERE l.receipt_id = t.receipt_id AND i.supplier = t.supplier AND i.buyer = t.buyer) AS billed_at
    FROM tickets t
    WHERE ticket_status = 'APPROVED'
)
GROUP BY ALL
