SELECT supplier, ${utc_period month ticket_created_timestamp} AS month, submission_source AS submission_type, buyer,
       count(*) AS ot_buyer_count, sum(total_amount)::DECIMAL(22, 2) AS ot_amount
FROM tickets
GROUP BY ALL
