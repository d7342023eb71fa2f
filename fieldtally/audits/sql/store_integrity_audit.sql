-- holds is null for the rows that a rule does not test.
WITH verdicts(rule, holds) AS (
    SELECT 'link_pair_unique', nullif(count(invoice_number) OVER (PARTITION BY receipt_id, invoice_number), 0) = 1
    FROM invoice_links
    UNION ALL SELECT 'link_ticket_exists', receipt_id IN (SELECT receipt_id FROM tickets) FROM invoice_links
    UNION ALL SELECT 'party_type_allowed', party_type IN ('supplier', 'buyer') FROM parties
    UNION ALL SELECT 'ticket_supplier_known', supplier_duns IN (SELECT duns FROM parties)
              FROM tickets WHERE supplier_duns IS NOT NULL
    UNION ALL SELECT 'ticket_buyer_known', buyer_duns IN (SELECT duns FROM parties)
              FROM tickets WHERE buyer_duns IS NOT NULL
    UNION ALL SELECT 'ticket_channel_allowed', submission_source IN ('AUTO', 'Direct Entry') FROM tickets
    UNION ALL SELECT 'invoice_channel_allowed', submission_type IN ('AUTO', 'Direct Entry') FROM invoices
    UNION ALL SELECT unnest(['link_pair_unique', 'link_ticket_exists', 'party_type_allowed', 'ticket_supplier_known',
                             'ticket_buyer_known', 'ticket_channel_allowed', 'invoice_channel_allowed']), NULL
)
SELECT rule, count(holds) AS checked_rows, count(*) FILTER (NOT holds) AS violating_rows FROM verdicts GROUP BY rule
