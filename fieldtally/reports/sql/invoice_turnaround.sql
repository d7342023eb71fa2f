SELECT supplier, submission_type, status, count(*) AS invoice_count,
       count(days) AS lag_count, avg(days) AS avg_lag_days
FROM (SELECT *, ${whole_days invoice_date status_date} AS days FROM invoices)
GROUP BY ALL
