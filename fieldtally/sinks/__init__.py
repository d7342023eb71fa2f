"""Output sinks: the store, the quarantine, the archive, logs, views, databases and CSV."""
