WITH store AS (
    SELECT * EXCLUDE (created_at, last_updated) FROM ${ticket_ingest}
), february AS (
    FROM store WHERE ${utc_period month ticket_created_timestamp} = DATE '2026-02-01'
)
SELECT 'by_id' AS lookup, *
FROM store
WHERE receipt_id IN (SELECT receipt.itemID FROM receipts WHERE ${utc_period day fetched_at} = DATE '2026-05-25')
UNION ALL
SELECT 'by_supplier_month', *
FROM february
WHERE supplier = (
    SELECT supplier FROM february WHERE supplier IS NOT NULL GROUP BY supplier ORDER BY count(*) DESC, supplier LIMIT 1
)
