SELECT nullif(sum(copies) - count(*), 0)::BIGINT AS surplus_count,
       nullif(count(*) FILTER (copies = 1), 0) AS singleton_count
FROM (SELECT count(*) AS copies FROM invoice_links GROUP BY receipt_id, invoice_number)
