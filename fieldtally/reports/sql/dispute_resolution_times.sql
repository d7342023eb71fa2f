WITH newest AS (
    SELECT receipt_id, buyer, submission_source, actions
    FROM ${cleaned_receipts}
    WHERE receipt_id IS NOT NULL AND last_action_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY receipt_id ORDER BY last_action_timestamp DESC, arrival) = 1
), entries AS (
    SELECT receipt_id, buyer, submission_source, entry.action AS action,
           ${parsed_time entry.actionDatetime} AS acted_at,
           row_number() OVER (PARTITION BY receipt_id ORDER BY entry.actionSequence, place) AS step
    FROM (SELECT *, unnest(actions) AS entry, generate_subscripts(actions, 1) AS place FROM newest)
    WHERE entry.actionSequence IS NOT NULL
)
SELECT dispute.buyer, dispute.submission_source, coalesce(ending.action, 'OPEN') AS resolution,
       count(*) AS dispute_count, avg(${hours_between dispute.acted_at ending.acted_at}) AS avg_hours
FROM (FROM entries WHERE action = 'DISPUTE') dispute
ASOF LEFT JOIN (FROM entries WHERE action IN ('SUBMIT', 'APPROVE', 'CANCEL')) ending
     ON dispute.receipt_id = ending.receipt_id AND dispute.step < ending.step
GROUP BY ALL
