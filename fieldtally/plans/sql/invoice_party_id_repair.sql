SELECT invoice_number, supplier, buyer, supplier_id AS supplier_duns, buyer_id AS buyer_duns,
       (supplier_id IS DISTINCT FROM i.supplier_duns)::INT + (buyer_id IS DISTINCT FROM i.buyer_duns)::INT AS ids_filled
FROM (
    SELECT *, coalesce(supplier_duns, (SELECT max(duns) FROM parties WHERE name = ${stripped supplier})) AS supplier_id,
           coalesce(buyer_duns, (SELECT max(duns) FROM parties WHERE name = ${stripped buyer})) AS buyer_id
    FROM invoices
) i
