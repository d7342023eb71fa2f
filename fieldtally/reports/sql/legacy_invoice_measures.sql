SELECT $1, if(submission_type IN ('B2B', 'AUTO', 'API'), 'AUTO', 'Direct Entry') AS submission_source_group,
       timezone('UTC', ${utc_period month status_date}::TIMESTAMP) AS invoice_month,
       count(*) AS invoice_count, sum(amount)::DECIMAL(22, 2) AS total_amount,
       avg(days) FILTER ((status = 'Approved') IS NOT FALSE) AS avg_approval_days,
       avg(days) FILTER ((status IN ('Submitted', 'Saved', 'Re-Submitted')) IS NOT FALSE) AS avg_submission_lag_days
FROM (SELECT *, ${whole_days invoice_date status_date} AS days FROM ${legacy_latest_invoice_statuses})
WHERE (status IN ('Cancelled', 'Disputed')) IS NOT TRUE
GROUP BY ALL
