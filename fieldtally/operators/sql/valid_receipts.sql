SELECT * FROM ${cleaned_receipts} WHERE len(${ticket_violations}) = 0
