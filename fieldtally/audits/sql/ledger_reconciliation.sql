SELECT supplier, buyer,
       count(DISTINCT ticket) AS api_ticket_cnt,
       count(DISTINCT ticket) FILTER (submission_source = 'AUTO') AS api_ticket_cnt_auto,
       count(DISTINCT ticket) FILTER (ledger_rows > 0) AS db_ticket_cnt_auto,
       count(DISTINCT ticket) FILTER (invoice_number IS NOT NULL) AS api_flipped_ticket_cnt,
       count(DISTINCT ticket) FILTER (flipped_id IS NOT NULL) AS db_flipped_ticket_cnt_auto,
       count(DISTINCT invoice) AS api_flipped_invoice_cnt,
       count(DISTINCT invoice) FILTER (invoice_in_ledger) AS db_flipped_invoice_cnt_auto
FROM (
    SELECT t.*, ledger_rows, flipped_id, ${folded t.ticket_number} AS ticket, ${folded link.invoice_number} AS invoice,
           EXISTS (FROM ledger_invoices l
                   WHERE ${folded l.number} = ${folded link.invoice_number}
                     AND ${folded l.remit_to_duns} = ${folded t.supplier_duns}
                     AND ${folded l.bill_to_duns} = ${folded t.buyer_duns}) AS invoice_in_ledger
    FROM tickets t
    LEFT JOIN ${ticket_ledger_matches} USING (receipt_id)
    LEFT JOIN invoice_links link USING (receipt_id)
)
GROUP BY ALL
