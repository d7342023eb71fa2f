SELECT DISTINCT supplier_duns, fetched_at, item_pos, unnest(${ticket_violations}, recursive := true)
FROM ${cleaned_receipts}
