${folded number} = ${folded invoice_number}
AND ${folded remit_to_duns} = ${folded supplier_duns}
AND ${folded bill_to_duns} = ${folded buyer_duns}
