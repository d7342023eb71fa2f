"""Read whole files as rows of ``file_key`` (the relative path), ``uploaded_at`` and ``content``.

Spark's built-in readers skip empty files and names that start with a dot or an underscore. Here, tasks list and
open the files directly, so every file produces a row and reading by key requires no directory listing.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from fieldtally import filesystem, shared_files
from fieldtally.operators.skew import repartition_small_scan
from fieldtally.schemas import INVOICE_WORKBOOKS

_FILE_SCHEMA = INVOICE_WORKBOOKS.schema
_ARROW_FILE_SCHEMA = to_arrow_schema(_FILE_SCHEMA)
_LISTING_SCHEMA = "file_key string, size bigint"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Paths that Spark treats as hidden. Partition directories and Parquet summary files are exempt.
_HIDDEN_PATH_PATTERN = (
    r"(\A|/)(\.|_(?![^/]*=|metadata|common_metadata))|\._COPYING_(/|\z)"
)


class FileSource(Protocol):
    def read_all(self) -> DataFrame:
        """Read all files."""

    def read_named(self, file_keys: DataFrame) -> DataFrame:
        """Read the files whose ``file_key`` is in ``file_keys``, ignoring duplicate keys."""


@dataclass(frozen=True)
class FileTable:
    """A file source backed by a table. ``read`` is called on every access to pick up new files."""

    read: Callable[[], DataFrame]

    def read_all(self) -> DataFrame:
        return repartition_small_scan(self.read())

    def read_named(self, file_keys: DataFrame) -> DataFrame:
        return self.read_all().join(
            file_keys.select("file_key").distinct(), "file_key", "left_semi"
        )


@dataclass(frozen=True)
class FileFolder:
    """A file source backed by a directory, which must be accessible from all executors."""

    spark: SparkSession
    folder: str

    def read_all(self) -> DataFrame:
        return self.read_named(self.listing())

    def read_named(self, file_keys: DataFrame) -> DataFrame:
        """Read files by key, skipping keys that point outside the directory."""
        location = self._location()
        distinct_keys = self._over_all_tasks(
            file_keys.select("file_key").dropna()
        ).distinct()
        return distinct_keys.mapInArrow(
            lambda batches: _read_files(location, _iter_file_keys(batches)),
            _FILE_SCHEMA,
        )

    def listing(self) -> DataFrame:
        """List each ``file_key`` and ``size``. One task lists the root, then subdirectories are listed in parallel."""
        location = self._location()
        entries = self.spark.range(0, 1, 1, 1).mapInArrow(
            lambda _: _list_entries(location, [""], False), _LISTING_SCHEMA
        )

        def expand_subdirs(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch
                yield from _list_entries(
                    location,
                    _iter_file_keys([batch.filter(batch["size"].is_null())]),
                    True,
                )

        return (
            self._over_all_tasks(entries)
            .mapInArrow(expand_subdirs, _LISTING_SCHEMA)
            .dropna()
        )

    def watch(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream files as they arrive, oldest first. Excludes the files listed by ``unwatched``."""
        reader = (
            file_stream_reader(self.spark, files_per_batch)
            .format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
        )
        file_key = substr("path", lit(len(self._location()) + 2))
        files = reader.load(self.folder, recursiveFileLookup=True)
        return files.select(file_key, "modificationTime", "content").toDF(
            *_FILE_SCHEMA.names
        )

    def unwatched(self) -> DataFrame:
        """List the empty and hidden files that Spark's file streams skip."""
        return self.listing().where(
            (col("size") == 0) | col("file_key").rlike(_HIDDEN_PATH_PATTERN)
        )

    def _location(self) -> str:
        return filesystem.qualify_path(self.spark, self.folder).rstrip("/")

    def _over_all_tasks(self, file_keys: DataFrame) -> DataFrame:
        """Repartition across all cores. Keys are small, so Spark would otherwise do all file I/O in a few tasks."""
        return file_keys.repartition(
            self.spark.sparkContext.defaultParallelism, "file_key"
        )


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a reader that accepts late files. By default, Spark skips files over a week older than the newest."""
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    return spark.readStream.options(maxFileAge="36500d", **rate_limit_options)


def _iter_file_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[str]:
    return (key for batch in batches for key in batch["file_key"].to_pylist())


def _list_entries(
    location: str, subdirs: Iterable[str], recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Yield one batch of entries per subdirectory. Directories have a null size."""
    arrow_fs, root = shared_files.resolve_filesystem(location)
    for subdir in subdirs:
        entries = arrow_fs.get_file_info(
            fs.FileSelector(f"{root}/{subdir}".rstrip("/"), recursive=recursive)
        )
        keys = pa.array(
            [entry.path.removeprefix(f"{root}/") for entry in entries], pa.string()
        )
        yield pa.record_batch(
            {
                "file_key": keys,
                "size": pa.array([entry.size for entry in entries], pa.int64()),
            }
        )


def _read_files(location: str, keys: Iterable[str]) -> Iterator[pa.RecordBatch]:
    arrow_fs, root = shared_files.resolve_filesystem(location)
    for key in filter(_is_safe_path, keys):
        if (entry := arrow_fs.get_file_info(f"{root}/{key}")).is_file:
            with arrow_fs.open_input_file(entry.path) as file:
                row = {
                    "file_key": key,
                    "uploaded_at": entry.mtime,
                    "content": file.read(),
                }
            yield pa.RecordBatch.from_pylist([row], _ARROW_FILE_SCHEMA)


def _is_safe_path(key: str) -> bool:
    """Return whether a key is free of path traversal and within filesystem length limits."""
    segments = key.encode().split(b"/")
    is_valid_length = len(key) <= 1_024 and max(map(len, segments)) < 256
    return (
        is_valid_length and "\0" not in key and {b"", b".", b".."}.isdisjoint(segments)
    )
