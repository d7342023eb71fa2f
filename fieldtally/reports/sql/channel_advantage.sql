WITH kinds AS (
    SELECT supplier, submission_source = 'AUTO' AS automated, count(*) AS tickets,
           100 * count(last_disputed_timestamp) / count(*) AS disputed_pct,
           100 * count(*) FILTER (ticket_status = 'CANCELLED') / count(*) AS canceled_pct,
           avg(${whole_days submitted_timestamp approved_timestamp}) AS approval_days
    FROM tickets
    GROUP BY ALL
)
SELECT a.supplier, a.tickets AS auto_count, m.tickets AS manual_count,
       m.disputed_pct - a.disputed_pct AS disputed_gap_pct,
       m.canceled_pct - a.canceled_pct AS canceled_gap_pct,
       m.approval_days - a.approval_days AS approval_gap_days
FROM kinds a
JOIN kinds m ON a.supplier IS NOT DISTINCT FROM m.supplier AND a.automated AND NOT m.automated
