WITH listed AS ${listed_pairs tickets},
     linked AS (SELECT receipt_id, invoice_number FROM invoice_links WHERE invoice_number IS NOT NULL)
SELECT *, 'missing_link' AS problem FROM (FROM listed EXCEPT FROM linked)
UNION ALL
SELECT *, 'stale_link' FROM (FROM linked EXCEPT FROM listed)
