WITH totals(report, row_count, ticket_amounts, invoice_amounts) AS (
    SELECT 'ticket_monthly_scorecard', count(*), [sum(ticket_amount)], NULL FROM ${ticket_monthly_scorecard}
    UNION ALL SELECT 'ticket_quarterly_scorecard', count(*), [sum(ticket_amount)], NULL FROM ${ticket_quarterly_scorecard}
    UNION ALL SELECT 'manual_entry_by_user', count(*), NULL, NULL FROM ${manual_entry_by_user}
    UNION ALL SELECT 'manual_entry_by_buyer', count(*), [sum(ticket_amount)], NULL FROM ${manual_entry_by_buyer}
    UNION ALL SELECT 'invoice_monthly', count(*), NULL, [sum(invoice_amount)] FROM ${invoice_monthly}
    UNION ALL SELECT 'joined_monthly', count(*), [sum(ticket_amount)], [sum(invoice_amount)] FROM ${joined_monthly}
    UNION ALL SELECT 'joined_monthly_by_buyer', count(*), [sum(ot_amount)], [sum(oi_amount)]
              FROM ${joined_monthly_by_buyer}
    UNION ALL SELECT 'joined_monthly_wide', count(*), [sum(ticket_amount_auto), sum(ticket_amount_direct_entry)],
                     [sum(invoice_amount_auto), sum(invoice_amount_direct_entry)]
              FROM ${joined_monthly_wide}
    UNION ALL SELECT 'joined_monthly_by_buyer_wide', count(*), [sum(ticket_amount_auto), sum(ticket_amount_direct_entry)],
                     [sum(invoice_amount_auto), sum(invoice_amount_direct_entry)]
              FROM ${joined_monthly_by_buyer_wide}
)
SELECT report, row_count, list_sum(ticket_amounts)::DECIMAL(22, 2) AS ticket_amount,
       list_sum(invoice_amounts)::DECIMAL(22, 2) AS invoice_amount
FROM totals
