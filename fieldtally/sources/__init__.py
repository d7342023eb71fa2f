"""Readers for tables, queue messages, archived responses, workbooks and the ticket service."""
