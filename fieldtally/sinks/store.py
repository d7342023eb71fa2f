"""The store: a directory of plain Parquet tables, loaded incrementally and merged on read.

Spark cannot update Parquet in place, and rewriting a large table for every load would cost far more
than the load itself. Each write therefore goes to a new versioned directory with only the affected rows::

    tickets/00000001-snapshot-<timestamp>/           the full table, laid out as described in ``sinks.layout``
    tickets/00000002-changes-<timestamp>/            upserts, which replace rows with the same key
    invoice_links/00000002-additions-<timestamp>/    inserts, which have new keys

A directory is committed once it has its ``_SUCCESS`` marker, so a failed write is never read. Each table
supports one writer at a time and any number of concurrent readers.
"""

import json
import re
from collections.abc import Callable, Collection
from dataclasses import replace
from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fieldtally import filesystem
from fieldtally.operators.constraints import conform_to_schema, empty_dataframe
from fieldtally.operators.narrowing import build_key_filter
from fieldtally.operators.skew import lookup
from fieldtally.operators.upsert import get_latest_per_key
from fieldtally.schemas import (
    INVOICE_LINKS,
    INVOICES,
    PARTIES,
    TEXT,
    TICKETS,
    TableSpec,
)
from fieldtally.sinks import layout
from fieldtally.steps import log_rows_written

STORED_TABLES = (TICKETS, INVOICES, INVOICE_LINKS, PARTIES)

# Every WRITES_PER_CHECK writes, compact if the deltas total at least COMPACTION_THRESHOLD of the snapshot's size.
WRITES_PER_CHECK = 32
COMPACTION_THRESHOLD = 0.2

_FOLDER_NAME_PATTERN = re.compile(
    r"(?P<version>\d{8})-(?P<kind>additions|changes|snapshot)-.+"
)


class _Commit(NamedTuple):
    version: int
    kind: str
    path: str


class Table:
    """A table in the store. ``origin`` is existing Parquet data that serves as its initial snapshot."""

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        folder: str,
        origin: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self._origin = origin
        added_columns = filesystem.list_child_names(spark, f"{folder}/_columns")
        self.spec = replace(
            spec, columns={**spec.columns, **dict.fromkeys(added_columns, TEXT)}
        )

    @property
    def version(self) -> int:
        """The number of committed writes. Compaction does not change the data and is not counted."""
        return max((commit.version for commit in self._live_writes()), default=0)

    def exists(self) -> bool:
        return bool(self._live_writes())

    def read(self) -> DataFrame:
        """Read the current version of the table. Later writes are not visible in the result."""
        return self._merged(lambda df: df)

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Read the rows matching ``keys``, as returned by ``narrowing.staged_keys``. Other rows are never shuffled."""
        return self._merged(build_key_filter(keys)) if self.exists() else self.read()

    def read_months(self, months: Collection[date | None]) -> DataFrame:
        """Read the rows whose ``spec.month_of`` falls in ``months``, given as month start dates. None matches null."""
        return self._merged(lambda df: layout.filter_by_months(df, self.spec, months))

    def upsert(self, df: DataFrame) -> DataFrame:
        """Insert or replace rows, at most one per key. Like all writes, returns the rows as written."""
        return self._add(df, "changes")

    def insert(self, df: DataFrame) -> DataFrame:
        """Insert rows whose keys are known to be new, which avoids a join on read."""
        return self._add(df, "additions")

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, even if ``df`` is empty."""
        return self._write(df, self.version + 1, "snapshot", True)

    def add_text_column(self, name: str) -> None:
        """Add a string column without rewriting any files. It reads as null for existing rows."""
        filesystem.make_folder(self.spark, f"{self.folder}/_columns/{name}")
        self.spec = replace(self.spec, columns={**self.spec.columns, name: TEXT})

    def compact(self) -> str:
        """Merge all commits into one snapshot and return its path for plain Parquet readers."""
        last_commit = self._live_writes()[-1]
        if last_commit.kind != "snapshot" or last_commit.path == self._origin:
            self._write(self.read(), last_commit.version, "snapshot", True)
        return self._live_writes()[0].path

    def superseded(self) -> list[str]:
        """List directories superseded by a later snapshot. They can be deleted once no running job reads them."""
        oldest_live_path = min(
            (
                commit.path
                for commit in self._live_writes()
                if commit.path != self._origin
            ),
            default="",
        )
        names = filter(
            _FOLDER_NAME_PATTERN.fullmatch,
            filesystem.list_child_names(self.spark, self.folder),
        )
        return [
            path
            for name in names
            if (path := f"{self.folder}/{name}") < oldest_live_path
        ]

    def _add(self, df: DataFrame, kind: str) -> DataFrame:
        if not (previous_commits := self._live_writes()):
            return self._write(df, 1, "snapshot", False)
        written_df = self._write(df, previous_commits[-1].version + 1, kind, False)
        if len(previous_commits) % WRITES_PER_CHECK == 0:
            snapshot_bytes, *delta_bytes = (
                filesystem.total_bytes(self.spark, commit.path)
                for commit in self._live_writes()
            )
            if sum(delta_bytes) >= COMPACTION_THRESHOLD * snapshot_bytes:
                self.compact()
        return written_df

    def _write(
        self, df: DataFrame, version: int, kind: str, allow_empty: bool
    ) -> DataFrame:
        path = f"{self.folder}/{version:08d}-{kind}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        write_fn = layout.write_snapshot if kind == "snapshot" else layout.write_batch
        write_fn(conform_to_schema(df, self.spec.schema), path, self.spec)
        written_df = self._scan(path).select(*self.spec.columns)
        if not allow_empty and written_df.isEmpty():
            filesystem.remove_own_folder(self.spark, path)
            return empty_dataframe(self.spark, self.spec.schema)
        filesystem.write_text_file(self.spark, f"{path}/_SUCCESS", "")
        log_rows_written(self.spark, path, self.spec.schema)
        return written_df

    def _live_writes(self) -> list[_Commit]:
        """Return the latest committed snapshot and all subsequent commits, oldest first."""
        commits = []
        for name in reversed(filesystem.list_child_names(self.spark, self.folder)):
            name_match = _FOLDER_NAME_PATTERN.fullmatch(name)
            path = f"{self.folder}/{name}"
            if name_match and filesystem.exists(self.spark, f"{path}/_SUCCESS"):
                commits.insert(
                    0, _Commit(int(name_match["version"]), name_match["kind"], path)
                )
                if name_match["kind"] == "snapshot":
                    return commits
        return (
            [_Commit(0, "snapshot", self._origin), *commits]
            if self._origin
            else commits
        )

    def _merged(self, filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Filter the live commits, then merge them. ``filter_fn`` must keep either all versions of a row or none."""
        if not (commits := self._live_writes()):
            return empty_dataframe(self.spark, self.spec.schema)
        key_columns = list(self.spec.key)
        columns = list(self.spec.columns)
        base_df = filter_fn(
            layout.read_snapshot(self.spark, commits[0].path, self.spec)
        ).select(columns)
        if insert_paths := [
            commit.path for commit in commits if commit.kind == "additions"
        ]:
            base_df = base_df.union(
                filter_fn(self._scan(*insert_paths)).select(columns)
            )
        if not (
            upsert_paths := [
                commit.path for commit in commits if commit.kind == "changes"
            ]
        ):
            return base_df
        upserts_df = filter_fn(
            self._scan(*upsert_paths).withColumn("_file", col("_metadata.file_path"))
        )
        if set(key_columns) <= set(self.spec.required):
            unchanged_df = base_df.join(
                upserts_df.select(key_columns), key_columns, "left_anti"
            )
        else:
            unchanged_df = lookup(
                base_df,
                upserts_df.select(key_columns),
                key_columns,
                "left_anti",
                match_nulls=True,
            )
        latest_df = (
            get_latest_per_key(upserts_df, key_columns, ["_file"])
            if len(upsert_paths) > 1
            else upserts_df
        )
        return unchanged_df.select(columns).union(latest_df.select(columns))

    def _scan(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(self.spec.schema).parquet(*paths)


class Store:
    """The tables under one root directory. A root that does not exist yet is treated as an empty store."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.archive = f"{self.root}/archive"
        self.quarantine = f"{self.root}/quarantine"
        self._origins = json.loads(
            filesystem.read_text_file(spark, f"{self.root}/origins.json") or "{}"
        )
        self.tickets = self.table(TICKETS)
        self.invoices = self.table(INVOICES)
        self.invoice_links = self.table(INVOICE_LINKS)
        self.parties = self.table(PARTIES)

    @classmethod
    def adopt(cls, spark: SparkSession, root: str, data_dir: str) -> "Store":
        """Initialize a new store from the tables in ``data_dir``, which are never copied or modified."""
        if filesystem.list_child_names(spark, root):
            raise FileExistsError(f"{root} is already in use.")
        folder = filesystem.qualify_path(spark, data_dir)
        tables = [
            name
            for name in filesystem.list_child_names(spark, folder)
            if name.endswith(".parquet")
        ]
        origins = {name.removesuffix(".parquet"): f"{folder}/{name}" for name in tables}
        if not any(spec.name in origins for spec in STORED_TABLES):
            raise FileNotFoundError(
                f"{data_dir} is not a folder of plain tables such as tickets.parquet."
            )
        filesystem.write_text_file(
            spark, f"{root}/origins.json", json.dumps(origins, indent=2)
        )
        return cls(spark, root)

    def table(self, spec: TableSpec) -> Table:
        return Table(
            self.spark, spec, f"{self.root}/{spec.name}", self._origins.get(spec.name)
        )
