WITH submissions AS (
    SELECT 'ticket' AS kind, supplier, buyer, submission_source = 'AUTO' AS automated FROM tickets
    UNION ALL
    SELECT 'invoice', supplier, buyer, submission_type = 'AUTO' FROM invoices
)
SELECT party_role, party,
       count(*) FILTER (kind = 'ticket' AND automated) AS ticket_auto,
       count(*) FILTER (kind = 'ticket' AND NOT automated) AS ticket_manual,
       ${rounded_ratio ticket_auto*100 ticket_auto+ticket_manual} AS ticket_auto_pct,
       count(*) FILTER (kind = 'invoice' AND automated) AS invoice_auto,
       count(*) FILTER (kind = 'invoice' AND NOT automated) AS invoice_manual,
       ${rounded_ratio invoice_auto*100 invoice_auto+invoice_manual} AS invoice_auto_pct
FROM (SELECT *, unnest(['supplier', 'buyer']) AS party_role, unnest([supplier, buyer]) AS party FROM submissions)
WHERE automated IS NOT NULL
GROUP BY party_role, party
