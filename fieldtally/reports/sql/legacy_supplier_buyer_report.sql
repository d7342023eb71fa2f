SELECT *
FROM ${legacy_ticket_measures supplier_duns,buyer_duns,submission_source_group}
LEFT JOIN ${legacy_supplier_names} USING (supplier_duns)
LEFT JOIN ${legacy_buyer_names} USING (buyer_duns)
