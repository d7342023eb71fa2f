SELECT receipt_id, ticket_number, supplier_duns, buyer_duns,
       CASE WHEN found.ledger_rows IS NULL THEN 'not_in_ledger'
            WHEN flipped_id IS NULL THEN 'flipped_in_store_only'
            ELSE 'flipped_in_ledger_only' END AS problem,
       coalesce(found.ledger_rows, 0) AS ledger_rows, flipped_id
FROM tickets
LEFT JOIN ${ticket_ledger_matches} found USING (receipt_id)
WHERE submission_source = 'AUTO'
  AND (found.ledger_rows IS NULL OR (invoice_number IS NULL) <> (flipped_id IS NULL))
