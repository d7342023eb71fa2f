-- Removing each pair's means from both variables leaves the coefficient of the fit with pair intercepts.
WITH observations AS (
    SELECT supplier_duns, buyer_duns, (submission_source = 'AUTO')::INT AS x,
           unnest(['submission_days', 'approval_days', 'disputed', 'canceled']) AS outcome,
           unnest([${hours_between service_date_to submitted_timestamp} / 24,
                   ${hours_between submitted_timestamp approved_timestamp} / 24,
                   (last_disputed_timestamp IS NOT NULL)::INT,
                   (ticket_status IS NOT DISTINCT FROM 'CANCELLED')::INT]) AS y
    FROM tickets
), centred AS (
    SELECT *, x - avg(x) OVER pair AS dx, y - avg(y) OVER pair AS dy
    FROM observations
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW pair AS (PARTITION BY outcome, supplier_duns, buyer_duns)
)
SELECT outcome, count(y) AS ticket_count, avg(y) FILTER (x = 1) - avg(y) FILTER (x = 0) AS raw_gap,
       sum(dx * dy) / nullif(sum(dx * dx), 0) AS effect
FROM (SELECT unnest(['submission_days', 'approval_days', 'disputed', 'canceled']) AS outcome)
LEFT JOIN centred USING (outcome)
GROUP BY outcome
