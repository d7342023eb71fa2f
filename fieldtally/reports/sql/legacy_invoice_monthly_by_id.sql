SELECT *
FROM ${legacy_invoice_measures supplier_duns}
LEFT JOIN ${legacy_invoice_supplier_names} USING (supplier_duns)
