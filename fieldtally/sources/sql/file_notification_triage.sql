WITH messages AS (
    SELECT DISTINCT message_id, queue_name,
           CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS document
    FROM queue_messages
    WHERE queue_name IN ('upload', 'replay')
), members AS (
    SELECT *, document ->> if(queue_name = 'upload', '$.Records[0].s3.bucket.name', '$.bucket') AS named_bucket,
           document ->> if(queue_name = 'upload', '$.Records[0].s3.object.key', '$.key') AS named_key
    FROM messages
)
SELECT message_id, queue_name,
       CASE WHEN document IS NULL THEN 'invalid_json'
            WHEN named_bucket <> '' AND named_key <> '' THEN 'accepted'
            ELSE 'incomplete' END AS outcome,
       if(outcome = 'accepted', named_bucket, NULL) AS bucket,
       if(outcome = 'accepted', url_decode(replace(named_key, '+', ' ')), NULL) AS file_key
FROM members
