SELECT DISTINCT receipt_id, ${stripped piece} AS invoice_number
FROM (SELECT receipt_id, unnest(string_split(invoice_number, ',')) AS piece FROM $1)
