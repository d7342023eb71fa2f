WITH created_together AS (
    SELECT ticket_number, count(*) AS cnt FROM tickets GROUP BY ticket_number, ticket_created_timestamp
)
SELECT * FROM tickets JOIN created_together USING (ticket_number) WHERE cnt >= 2
