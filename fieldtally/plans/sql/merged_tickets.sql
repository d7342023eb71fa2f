-- One row per ticket from versions with an arrival rank, which is null for a stored row. The second
-- argument names the row, opening or newest, that supplies the details other than status and amount.
WITH opening AS (SELECT DISTINCT ON (receipt_id) * FROM $1 ORDER BY arrival NULLS FIRST),
     newest AS (SELECT DISTINCT ON (receipt_id) * FROM $1 ORDER BY last_action_timestamp DESC, arrival NULLS FIRST)
SELECT receipt_id, opening.ticket_number, opening.supplier, opening.supplier_duns, opening.buyer, opening.buyer_duns,
       newest.ticket_status, newest.last_action_timestamp,
       $2.submitted_timestamp, $2.last_submitted_timestamp, $2.approved_timestamp, $2.cancelled_timestamp,
       $2.last_disputed_timestamp, opening.ticket_created_timestamp, $2.service_date_from, $2.service_date_to,
       opening.ticket_created_action, opening.ticket_created_name, opening.ticket_created_email, newest.total_amount,
       $2.receipt_type, $2.currency, $2.invoiced_status, $2.invoice_number, opening.submission_source,
       $2.afe, $2.cost_center, $2.major, $2.minor, $2.gl, opening.href, opening.ingested_at
FROM opening JOIN newest USING (receipt_id)
