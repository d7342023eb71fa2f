WITH covered AS (
    SELECT DISTINCT duns,
           unnest(generate_series(start_date, coalesce(end_date, ${utc_period day sent_at}), INTERVAL 1 DAY))::DATE AS day
    FROM ${fetch_request_triage} JOIN queue_messages USING (message_id)
)
SELECT duns, day + 1 AS gap_start, next_day - 1 AS gap_end, (next_day - day - 1)::INT AS gap_days
FROM (SELECT *, lead(day) OVER (PARTITION BY duns ORDER BY day) AS next_day FROM covered)
WHERE next_day - day > 1
