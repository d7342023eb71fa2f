SELECT t.receipt_id, count(*) AS ledger_rows, max(l.invoice_operation_id) AS flipped_id
FROM tickets t
JOIN ledger_tickets l ON ${folded l.number} = ${folded t.ticket_number}
                     AND ${folded l.vendor_duns} = ${folded t.supplier_duns}
                     AND ${folded l.ship_to_duns} = ${folded t.buyer_duns}
GROUP BY ALL
