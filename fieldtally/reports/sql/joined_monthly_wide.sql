SELECT supplier, month,
       max(ticket_count) FILTER (submission_type = 'AUTO') AS ticket_count_auto,
       max(ticket_amount) FILTER (submission_type = 'AUTO') AS ticket_amount_auto,
       max(ticket_count) FILTER (submission_type = 'Direct Entry') AS ticket_count_direct_entry,
       max(ticket_amount) FILTER (submission_type = 'Direct Entry') AS ticket_amount_direct_entry,
       max(invoice_count) FILTER (submission_type = 'AUTO') AS invoice_count_auto,
       max(invoice_amount) FILTER (submission_type = 'AUTO') AS invoice_amount_auto,
       max(invoice_count) FILTER (submission_type = 'Direct Entry') AS invoice_count_direct_entry,
       max(invoice_amount) FILTER (submission_type = 'Direct Entry') AS invoice_amount_direct_entry
FROM ${joined_monthly}
GROUP BY ALL
