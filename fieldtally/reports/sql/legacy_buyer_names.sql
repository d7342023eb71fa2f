SELECT * FROM ${legacy_party_names buyer legacy_latest_tickets}
