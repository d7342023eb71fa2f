SELECT supplier, submission_type, status, count(*) AS invoice_count,
       sum(amount)::DECIMAL(22, 2) AS invoice_amount,
       ${rounded_ratio count(*)*100 max(peers)} AS share_pct
FROM (SELECT *, count(*) OVER (PARTITION BY supplier, submission_type) AS peers FROM invoices)
GROUP BY ALL
