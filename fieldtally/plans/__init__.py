"""Idempotent jobs that read their inputs, apply the operators and write to a store."""
