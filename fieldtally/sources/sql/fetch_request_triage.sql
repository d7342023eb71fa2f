WITH messages AS (
    SELECT message_id, sent_at, count(*) AS deliveries,
           CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS document
    FROM queue_messages
    WHERE queue_name = 'fetch'
    GROUP BY ALL
), members AS (
    SELECT *, nullif(document ->> 'duns', '') AS duns, document ->> 'start_date' AS first_day,
           document ->> 'end_date' AS last_day
    FROM messages
)
SELECT message_id, deliveries,
       CASE WHEN document IS NULL THEN 'invalid_json' WHEN duns IS NULL THEN 'missing_duns' ELSE 'accepted' END AS outcome,
       duns,
       if(duns IS NULL, NULL, coalesce(${parsed_date first_day}, ${utc_period day sent_at} - 7)) AS start_date,
       if(duns IS NULL, NULL, ${parsed_date last_day}) AS end_date
FROM members
