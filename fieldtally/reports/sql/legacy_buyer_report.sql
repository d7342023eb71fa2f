SELECT *
FROM ${legacy_ticket_measures buyer_duns,submission_source_group}
LEFT JOIN ${legacy_buyer_names} USING (buyer_duns)
