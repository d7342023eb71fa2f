"""Shared setup for trial runs: a temporary store, and fixed dates and times that make runs comparable."""

from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from fieldtally.scratch import new_scratch_path
from fieldtally.sinks.store import Store

RUN_TIME = datetime(2026, 6, 1, tzinfo=UTC)
SYNC_DATE = date(2026, 5, 25)
HISTORY_START = date(2025, 1, 1)
LOOKUP_MONTH = date(2026, 2, 1)


def create_trial_store(spark: SparkSession, data_dir: str | None = None) -> Store:
    """Create a store in the shared scratch folder, optionally seeded with the tables in ``data_dir``."""
    root = new_scratch_path(spark, "store")
    return Store.adopt(spark, root, data_dir) if data_dir else Store(spark, root)
