WITH linked AS (
    SELECT link.invoice_number, supplier_duns, buyer_duns, submission_source
    FROM invoice_links link JOIN tickets USING (receipt_id)
    WHERE link.invoice_number <> ''
), unmatched AS (
    SELECT invoice_number, supplier_duns, buyer_duns, 'not_in_ledger' AS problem
    FROM linked ANTI JOIN ledger_invoices ON ${is_ledger_invoice}
    WHERE submission_source = 'AUTO'
    UNION ALL
    SELECT number, remit_to_duns, bill_to_duns, 'not_in_store'
    FROM ledger_invoices ANTI JOIN linked ON ${is_ledger_invoice}
)
SELECT unnest(min(struct_pack(invoice_number, supplier_duns, buyer_duns))), problem, count(*) AS row_count
FROM unmatched
GROUP BY ${folded invoice_number}, ${folded supplier_duns}, ${folded buyer_duns}, problem
