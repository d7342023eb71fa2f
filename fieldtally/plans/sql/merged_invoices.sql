-- One row per invoice from status rows in log_id order, where a stored row has a null log_id.
WITH opening AS (
    SELECT DISTINCT ON (invoice_number, supplier, buyer) * FROM $1 ORDER BY log_id NULLS FIRST
), winner AS (
    SELECT DISTINCT ON (invoice_number, supplier, buyer) version.*
    FROM $1 version JOIN opening USING (invoice_number, supplier, buyer)
    WHERE version.status_date >= opening.status_date OR version.log_id IS NOT DISTINCT FROM opening.log_id
    ORDER BY version.status_date DESC, version.log_id DESC NULLS LAST
)
SELECT winner.log_id, invoice_number, supplier, opening.supplier_duns, buyer, opening.buyer_duns,
       winner.invoice_date, winner.status, winner.status_date, winner.current_owner, winner.amount,
       opening.invoice_type, winner.submission_type, winner.ingested_at
FROM opening JOIN winner USING (invoice_number, supplier, buyer)
