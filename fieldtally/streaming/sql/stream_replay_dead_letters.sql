SELECT DISTINCT message_id, sent_at,
       CASE WHEN triage.outcome <> 'accepted' THEN triage.outcome
            WHEN file.outcome IS NULL THEN 'missing_file'
            ELSE 'broken_file' END AS reason,
       queue_messages.body,
       CASE reason WHEN 'invalid_json' THEN 'the body is not one complete JSON object'
                   WHEN 'incomplete' THEN 'the body names no bucket or no key'
                   WHEN 'missing_file' THEN 'the announced file does not exist'
                   ELSE 'the body is not one complete JSON array of objects' END AS error_text
FROM queue_messages
JOIN ${file_notification_triage} triage USING (message_id, queue_name)
LEFT JOIN ${receipt_file_outcomes} file USING (file_key)
WHERE queue_name = 'replay' AND coalesce(file.outcome, 'broken') = 'broken'
