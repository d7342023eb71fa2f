WITH users AS (
    SELECT supplier, ${utc_period month ticket_created_timestamp} AS month,
           ticket_created_name, ticket_created_email, count(*) AS ticket_count
    FROM tickets
    WHERE submission_source <> 'AUTO'
    GROUP BY ALL
)
SELECT * EXCLUDE (everyone), ${rounded_ratio ticket_count*100 everyone} AS share_pct,
       rank() OVER (PARTITION BY supplier, month ORDER BY ticket_count DESC)::INT AS user_rank
FROM (SELECT *, sum(ticket_count) OVER (PARTITION BY supplier, month) AS everyone FROM users)
