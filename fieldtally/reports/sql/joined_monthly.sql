SELECT supplier, month, submission_type,
       if(supplier IS NULL OR month IS NULL OR submission_type IS NULL, NULL, COLUMNS('.*_(count|amount)'))
FROM ${joined_monthly_complete}
