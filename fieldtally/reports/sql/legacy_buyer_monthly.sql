SELECT *
FROM ${legacy_ticket_measures buyer_duns,submission_source_group,activity_month}
LEFT JOIN ${legacy_buyer_names} USING (buyer_duns)
