SELECT supplier, ${utc_period month invoice_date} AS month, submission_type, buyer,
       count(*) AS oi_buyer_count, sum(amount)::DECIMAL(22, 2) AS oi_amount
FROM invoices
GROUP BY ALL
