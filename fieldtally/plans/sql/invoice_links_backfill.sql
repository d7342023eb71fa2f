WITH archived AS (FROM ${archived_receipts} WHERE receipt_id IS NOT NULL)
SELECT *,
       CASE WHEN receipt_id NOT IN (SELECT receipt_id FROM tickets) THEN 'orphan'
            WHEN EXISTS (FROM invoice_links link
                         WHERE link.receipt_id = pair.receipt_id AND link.invoice_number = pair.invoice_number)
                 THEN 'known'
            WHEN length(invoice_number) > 40 THEN 'too_long'
            ELSE 'added' END AS outcome
FROM ${listed_pairs archived} pair
