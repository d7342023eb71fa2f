-- Where a figure is unknown: 8 minutes per ticket, 12 per correction and 30.00 an hour.
SELECT * EXCLUDE (cent_minutes),
       ((cent_minutes + 30) // 60 * 0.01)::DECIMAL(22, 2) AS payroll_cost,
       ((cent_minutes + 30 * months_spanned) // (60 * months_spanned) * 0.01)::DECIMAL(22, 2) AS payroll_cost_per_month
FROM (
    SELECT supplier, count(*) AS manual_tickets, count(last_disputed_timestamp) AS corrected_tickets,
           (date_diff('month', min(month), max(month)) + 1)::INT AS months_spanned,
           sum(typing) / 60 AS entry_hours, sum(correcting) / 60 AS correction_hours,
           sum((typing + correcting) * coalesce(hourly_cost, 30) * 100)::BIGINT AS cent_minutes
    FROM (
        SELECT *, ${utc_period month ticket_created_timestamp} AS month, coalesce(ticket_minutes, 8) AS typing,
               if(last_disputed_timestamp IS NULL, 0, coalesce(correction_minutes, 12)) AS correcting
        FROM tickets LEFT JOIN entry_costs USING (supplier_duns)
    )
    WHERE submission_source <> 'AUTO'
    GROUP BY supplier
)
