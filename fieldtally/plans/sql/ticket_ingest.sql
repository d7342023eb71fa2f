SELECT loaded.*,
       if(stored.receipt_id IS NULL, TIMESTAMPTZ '2026-06-01 00:00:00+00', stored.created_at) AS created_at,
       if(loaded.last_action_timestamp = stored.last_action_timestamp,
          stored.last_updated, TIMESTAMPTZ '2026-06-01 00:00:00+00') AS last_updated
FROM ${loaded_tickets newest} loaded
LEFT JOIN tickets stored ON stored.receipt_id = loaded.receipt_id
