SELECT supplier, month, buyer,
       max(ot_buyer_count) FILTER (submission_type = 'AUTO') AS ticket_count_auto,
       max(ot_amount) FILTER (submission_type = 'AUTO') AS ticket_amount_auto,
       max(ot_buyer_count) FILTER (submission_type = 'Direct Entry') AS ticket_count_direct_entry,
       max(ot_amount) FILTER (submission_type = 'Direct Entry') AS ticket_amount_direct_entry,
       max(oi_buyer_count) FILTER (submission_type = 'AUTO') AS invoice_count_auto,
       max(oi_amount) FILTER (submission_type = 'AUTO') AS invoice_amount_auto,
       max(oi_buyer_count) FILTER (submission_type = 'Direct Entry') AS invoice_count_direct_entry,
       max(oi_amount) FILTER (submission_type = 'Direct Entry') AS invoice_amount_direct_entry
FROM ${joined_monthly_by_buyer}
GROUP BY ALL
