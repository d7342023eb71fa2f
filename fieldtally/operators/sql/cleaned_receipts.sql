WITH arrivals AS (SELECT *, rank() OVER (ORDER BY fetched_at, supplier_duns, item_pos) AS arrival FROM receipts)
SELECT * FROM ${flattened_receipts arrivals}
