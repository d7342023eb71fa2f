SELECT supplier, submission_source, count(*) AS ticket_count,
       count(to_submission) AS submission_lag_count, avg(to_submission) AS avg_service_to_submission_days,
       count(to_approval) AS approval_lag_count, avg(to_approval) AS avg_submission_to_approval_days
FROM (
    SELECT *, ${whole_days service_date_to submitted_timestamp} AS to_submission,
           ${whole_days submitted_timestamp approved_timestamp} AS to_approval
    FROM tickets
)
GROUP BY ALL
