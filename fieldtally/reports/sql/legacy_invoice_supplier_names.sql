SELECT * FROM ${legacy_party_names supplier legacy_latest_invoice_statuses}
