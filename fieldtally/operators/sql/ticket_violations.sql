-- The list of rules that the ticket row in scope breaks.
[{'column_name': name, 'rule': 'missing', 'actual_length': NULL::INT}
 FOR name IN [if(receipt_id IS NULL, 'receipt_id', NULL), if(last_action_timestamp IS NULL, 'last_action_timestamp', NULL)]
 IF name IS NOT NULL]
|| [{'column_name': c[1], 'rule': 'too_long', 'actual_length': length(c[2])::INT}
    FOR c IN [
        ['receipt_id', receipt_id, '15'], ['ticket_number', ticket_number, '40'],
        ['supplier', supplier, '200'], ['supplier_duns', supplier_duns, '20'],
        ['buyer', buyer, '200'], ['buyer_duns', buyer_duns, '20'], ['ticket_status', ticket_status, '30'],
        ['ticket_created_action', ticket_created_action, '30'], ['ticket_created_name', ticket_created_name, '100'],
        ['ticket_created_email', ticket_created_email, '200'], ['receipt_type', receipt_type, '30'],
        ['currency', currency, '10'], ['invoiced_status', invoiced_status, '40'],
        ['invoice_number', invoice_number, '250'], ['afe', afe, '30'], ['cost_center', cost_center, '30'],
        ['major', major, '20'], ['minor', minor, '20'], ['gl', gl, '40'], ['href', href, '200']
    ]
    IF length(c[2]) > c[3]::INT]
