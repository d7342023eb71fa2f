SELECT file_key, item_pos, supplier_duns, fetched_at, receipt_id, ticket_number, buyer, invoice_number,
       last_action_timestamp, total_amount, coalesce(len(actions), 0)::INT AS action_count
FROM ${archived_receipts}
