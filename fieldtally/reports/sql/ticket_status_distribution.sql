SELECT supplier, submission_source, ticket_status, count(*) AS ticket_count,
       sum(total_amount)::DECIMAL(22, 2) AS ticket_amount,
       ${rounded_ratio count(*)*100 max(peers)} AS share_pct
FROM (SELECT *, count(*) OVER (PARTITION BY supplier, submission_source) AS peers FROM tickets)
GROUP BY ALL
