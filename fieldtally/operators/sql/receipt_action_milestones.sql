SELECT supplier_duns, fetched_at, item_pos, COLUMNS('ticket_created_.*'), cancelled_timestamp, last_disputed_timestamp
FROM ${cleaned_receipts}
