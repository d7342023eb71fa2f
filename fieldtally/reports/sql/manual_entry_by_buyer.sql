SELECT supplier, time_bucket(INTERVAL 6 MONTH, ${utc_period day ticket_created_timestamp}) AS semiannual, buyer,
       count(*) AS ticket_count, sum(total_amount)::DECIMAL(22, 2) AS ticket_amount
FROM tickets
WHERE submission_source <> 'AUTO'
GROUP BY ALL
