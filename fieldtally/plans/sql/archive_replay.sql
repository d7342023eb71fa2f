SELECT receipt_id, coalesce(patch, tickets.invoice_number) AS invoice_number,
       patch IS NOT NULL AND patch IS DISTINCT FROM tickets.invoice_number AS changed, last_action_timestamp
FROM tickets
LEFT JOIN (
    SELECT receipt_id, arg_max(invoice_number, arrival) AS patch
    FROM ${archived_receipts}
    WHERE length(invoice_number) <= 250
    GROUP BY ALL
) USING (receipt_id)
