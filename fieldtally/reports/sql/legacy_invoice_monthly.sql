SELECT * FROM ${legacy_invoice_measures supplier}
