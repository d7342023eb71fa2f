SELECT supplier, month, submission_type, buyer,
       if(supplier IS NULL OR month IS NULL OR submission_type IS NULL OR buyer IS NULL, NULL, max(COLUMNS('^o[it]_.*')))
FROM (FROM ${invoice_monthly_by_buyer} UNION ALL BY NAME FROM ${ticket_monthly_by_buyer})
GROUP BY supplier, month, submission_type, buyer
