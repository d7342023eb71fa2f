"""Materialize intermediate results in the cluster's shared checkpoint directory.

Writing a DataFrame there computes it once, truncates its lineage and protects it from executor loss. It also
gives Spark accurate size statistics, so later joins broadcast it only if it really is small.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fieldtally import filesystem

# Session config key that holds the directory of the current ``scratch_scope``. Streaming queries inherit it.
_SCOPE_KEY = "spark.fieldtally.scratchScope"


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fieldtally-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{spark.conf.get(_SCOPE_KEY, None) or get_scratch_root(spark)}/fieldtally-{label}-{uuid.uuid4().hex}"


@contextmanager
def own_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique scratch path and delete its files on exit."""
    path = new_scratch_path(spark, label)
    try:
        yield path
    finally:
        filesystem.remove_own_folder(spark, path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch data written in the block. Results must be consumed inside the block."""
    if spark.conf.get(_SCOPE_KEY, None):
        raise RuntimeError("This session is already inside a scratch scope.")
    with own_folder(spark, "run") as scope_dir:
        spark.conf.set(_SCOPE_KEY, scope_dir)
        try:
            yield
        finally:
            spark.conf.unset(_SCOPE_KEY)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and read them back. The files are kept until the enclosing ``scratch_scope`` exits."""
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession, "stage"))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` like ``stage``, but delete the files when the block exits."""
    with own_folder(rows.sparkSession, "stage") as path:
        yield _materialize_to_parquet(rows, path)


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
