WITH events AS (
    SELECT invoice_number, supplier, buyer, status, status_date, min(log_id) AS log_id
    FROM invoice_log
    WHERE COLUMNS(['invoice_number', 'supplier', 'buyer', 'status', 'status_date']) IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT *, lag(status) OVER history AS from_status, lag(status_date) OVER history AS since
    FROM events
    WINDOW history AS (PARTITION BY invoice_number, supplier, buyer ORDER BY status_date, log_id)
)
SELECT buyer, from_status, status AS to_status, count(*) AS transition_count,
       avg(${hours_between since status_date}) AS avg_hours
FROM steps
WHERE from_status IS NOT NULL
GROUP BY ALL
