SELECT *
FROM ${legacy_ticket_measures supplier_duns,submission_source_group,activity_month}
LEFT JOIN ${legacy_supplier_names} USING (supplier_duns)
