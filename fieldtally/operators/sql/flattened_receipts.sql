SELECT * EXCLUDE (receipt, creation, cancellation, disputes, dispute),
       receipt.actions AS actions,
       receipt.submissionSource AS raw_channel,
       receipt.itemID AS receipt_id,
       receipt.receiptNumber AS ticket_number,
       receipt.supplierParty.name AS supplier,
       receipt.buyerParty.name AS buyer,
       receipt.buyerParty.partyDUNS AS buyer_duns,
       receipt.status AS ticket_status,
       ${parsed_time receipt.lastActionDatetime} AS last_action_timestamp,
       ${parsed_time receipt.submittedDatetime} AS submitted_timestamp,
       ${parsed_time receipt.lastSubmittedDatetime} AS last_submitted_timestamp,
       ${parsed_time receipt.approvedDatetime} AS approved_timestamp,
       ${parsed_time cancellation.actionDatetime} AS cancelled_timestamp,
       ${parsed_time dispute.actionDatetime} AS last_disputed_timestamp,
       ${parsed_time creation.actionDatetime} AS ticket_created_timestamp,
       ${parsed_time receipt.serviceDateFrom} AS service_date_from,
       ${parsed_time receipt.serviceDateTo} AS service_date_to,
       creation.action AS ticket_created_action,
       creation.actionByUserFullName AS ticket_created_name,
       creation.actionByUserEmailAddress AS ticket_created_email,
       ${parsed_money receipt.totalAmount} AS total_amount,
       receipt.receiptType AS receipt_type,
       receipt.currencyCode AS currency,
       receipt.invoicedStatus AS invoiced_status,
       receipt.invoiceNumber AS invoice_number,
       if(receipt.submissionSource = 'AUTO', 'AUTO', 'Direct Entry') AS submission_source,
       receipt.afe.number AS afe,
       receipt.costCenter.number AS cost_center,
       receipt.major.code AS major,
       receipt.minor.code AS minor,
       receipt.glCoding AS gl,
       receipt.links[1].href AS href,
       fetched_at AS ingested_at
FROM (
    SELECT *,
           [a FOR a IN receipt.actions IF a.actionSequence = 0 AND a.action IN ('SAVE', 'SUBMIT')][-1] AS creation,
           [a FOR a IN receipt.actions IF a.action = 'CANCEL'][-1] AS cancellation,
           [a FOR a IN receipt.actions IF a.action = 'DISPUTE'] AS disputes,
           disputes[list_min([[-coalesce(a.actionSequence, 0), place] FOR a, place IN disputes])[2]] AS dispute
    FROM $1
)
