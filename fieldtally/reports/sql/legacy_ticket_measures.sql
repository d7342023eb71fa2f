SELECT $1, count(*) AS ticket_count, sum(total_amount)::DECIMAL(22, 2) AS total_amount,
       avg(${whole_days last_submitted_timestamp approved_timestamp}) AS avg_approval_days,
       avg(${whole_days service_date_to submitted_timestamp}) AS avg_submission_lag_days
FROM (
    SELECT *, if(submission_source IN ('AUTO', 'API'), 'AUTO', 'Direct Entry') AS submission_source_group,
           timezone('UTC', ${utc_period month submitted_timestamp}::TIMESTAMP) AS activity_month
    FROM ${legacy_latest_tickets}
)
GROUP BY ALL
