"""Structured Streaming versions of the load jobs.

No job uses a watermark, so arbitrarily late rows are still processed. Every batch handler is idempotent,
so a restart only needs the checkpoint.
"""
