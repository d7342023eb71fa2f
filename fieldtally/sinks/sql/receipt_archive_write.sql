SELECT supplier_duns, fetched_at,
       supplier_duns || strftime(timezone('UTC', fetched_at), '-%Y%m%d-%H%M%S.json') AS archive_name,
       count(*) AS receipt_count, coalesce(sum(len(receipt.actions)), 0)::BIGINT AS action_count,
       first(receipt.itemID ORDER BY item_pos) AS first_item_id,
       last(receipt.itemID ORDER BY item_pos) AS last_item_id
FROM (SELECT DISTINCT * FROM receipts)
GROUP BY ALL
