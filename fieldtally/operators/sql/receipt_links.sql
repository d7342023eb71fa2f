SELECT supplier_duns, fetched_at, item_pos, receipt.itemID AS receipt_id,
       link_pos::INT AS link_pos, receipt.links[link_pos + 1].href AS href
FROM (SELECT *, unnest(if(len(receipt.links) > 0, range(len(receipt.links)), [NULL])) AS link_pos FROM receipts)
