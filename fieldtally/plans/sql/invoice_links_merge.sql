WITH delivered AS ${valid_receipts},
     stored AS (SELECT receipt_id, invoice_number FROM invoice_links)
SELECT *, false AS is_new FROM stored
UNION ALL
SELECT *, true FROM (FROM ${listed_pairs delivered} WHERE length(invoice_number) <= 40 EXCEPT FROM stored)
