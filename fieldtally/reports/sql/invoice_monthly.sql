SELECT supplier, ${utc_period month invoice_date} AS month, submission_type,
       count(*) AS invoice_count, sum(amount)::DECIMAL(22, 2) AS invoice_amount
FROM invoices
GROUP BY ALL
