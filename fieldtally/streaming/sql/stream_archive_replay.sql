WITH patches AS (
    SELECT receipt.itemID AS receipt_id, receipt.invoiceNumber AS invoice_number,
           (fetched_at, supplier_duns, item_pos) AS arrival
    FROM receipts
), latest AS (
    SELECT receipt_id, arg_max(invoice_number, arrival) AS patch
    FROM patches
    WHERE length(invoice_number) <= 250
    GROUP BY ALL
), linked AS (
    SELECT receipt_id, count(DISTINCT invoice_number) AS numbers
    FROM (
        SELECT receipt_id, invoice_number FROM invoice_links
        UNION ALL
        FROM ${listed_pairs patches} WHERE length(invoice_number) <= 40
    )
    GROUP BY ALL
)
SELECT receipt_id, coalesce(patch, tickets.invoice_number) AS invoice_number,
       patch IS NOT NULL AND patch IS DISTINCT FROM tickets.invoice_number AS changed,
       coalesce(numbers, 0) AS link_count
FROM tickets LEFT JOIN latest USING (receipt_id) LEFT JOIN linked USING (receipt_id)
