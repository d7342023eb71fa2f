WITH requests AS (
    SELECT duns, gap_start AS start_date, gap_end AS end_date FROM ${fetch_coverage_gaps}
), versions AS (
    FROM tickets UNION ALL BY NAME FROM ${valid_receipts} SEMI JOIN requests ON ${is_requested}
)
SELECT * FROM ${merged_tickets versions newest}
