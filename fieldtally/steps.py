"""Helpers for running job steps."""

import logging
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

logger = logging.getLogger(__name__)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of idle cores.

    Waits for all of them, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def optional_step(description: str) -> Iterator[None]:
    """Log a warning instead of raising when a non-critical step fails."""
    try:
        yield
    except Exception:
        logger.warning("Could not %s; carrying on.", description, exc_info=True)


def log_rows_written(spark: SparkSession, output_dir: str, schema: StructType) -> None:
    """Log the number of rows written. The count is read from Parquet footers, and only if INFO is enabled."""
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "Wrote %d rows to %s",
            spark.read.schema(schema).parquet(output_dir).count(),
            output_dir,
        )
