SELECT supplier, month, submission_source, ticket_count, ticket_amount,
       ${rounded_ratio creation_days created_later} AS avg_submission_lag_days,
       ${rounded_ratio approval_days approved_later} AS avg_approved_days,
       canceled, ${rounded_ratio canceled*100 ticket_count} AS canceled_pct,
       disputed, ${rounded_ratio disputed*100 ticket_count} AS disputed_pct,
       undisputed AS approved_without_dispute,
       ${rounded_ratio undisputed*100 ticket_count} AS approved_without_dispute_pct
FROM (
    SELECT supplier, ${utc_period month ticket_created_timestamp} AS month, submission_source,
           count(*) AS ticket_count,
           sum(total_amount)::DECIMAL(22, 2) AS ticket_amount,
           sum(${whole_days service_date_to ticket_created_timestamp})
               FILTER (ticket_created_timestamp > service_date_to) AS creation_days,
           count(*) FILTER (ticket_created_timestamp > service_date_to) AS created_later,
           sum(${whole_days service_date_to approved_timestamp})
               FILTER (approved_timestamp > service_date_to) AS approval_days,
           count(*) FILTER (approved_timestamp > service_date_to) AS approved_later,
           if(count(ticket_status) > 0, count(*) FILTER (ticket_status = 'CANCELLED'), NULL) AS canceled,
           count(last_disputed_timestamp) AS disputed,
           if(count(ticket_status) + count(last_disputed_timestamp) > 0,
              count(*) FILTER (ticket_status = 'APPROVED' AND last_disputed_timestamp IS NULL), NULL) AS undisputed
    FROM tickets
    GROUP BY ALL
)
