invoice_number IS NOT NULL AND supplier IS NOT NULL AND buyer IS NOT NULL
AND greatest(length(invoice_number) - 40, length(supplier) - 200, length(supplier_duns) - 20,
             length(buyer) - 200, length(buyer_duns) - 20, length(status) - 30, length(current_owner) - 100,
             length(invoice_type) - 100, length(submission_type) - 50) <= 0
