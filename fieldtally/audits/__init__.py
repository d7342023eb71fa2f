"""Audits of the store's internal consistency, agreement with external ledgers and ingestion coverage."""
