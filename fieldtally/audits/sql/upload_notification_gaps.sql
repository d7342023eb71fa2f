WITH announced AS (
    SELECT file_key, min(sent_at) AS sent_at
    FROM ${file_notification_triage} JOIN queue_messages USING (message_id, queue_name)
    WHERE queue_name = 'upload' AND outcome = 'accepted'
    GROUP BY ALL
)
SELECT file_key, if(sent_at IS NULL, 'never_announced', 'missing_file') AS problem,
       coalesce(uploaded_at, sent_at) AS since
FROM announced FULL JOIN invoice_workbooks USING (file_key)
WHERE sent_at IS NULL OR uploaded_at IS NULL
