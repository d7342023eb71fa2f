"""Job registration, CLI option definitions and shared input/output helpers."""

from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from fieldtally import schemas
from fieldtally.sinks.csv_export import write_csv
from fieldtally.sinks.store import Store
from fieldtally.sources.files import FileFolder, FileSource, FileTable
from fieldtally.sources.tables import read_parquet

Job = Callable[[Store, Namespace], None]
Option = tuple[str, dict]

JOBS: dict[Job, Sequence[Option]] = {}

_PREVIEW_ROWS = 50


def job(*options: Option) -> Callable[[Job], Job]:
    """Register a function as a CLI command, using its name as the command name and its docstring as the help text."""

    def register(function: Job) -> Job:
        JOBS[function] = options
        return function

    return register


def required(flag: str, description: str, **kwargs) -> Option:
    return flag, {"help": description, "required": True, **kwargs}


def optional(flag: str, description: str, **kwargs) -> Option:
    return flag, {"help": description, **kwargs}


def instant(text: str) -> datetime:
    """Parse an ISO timestamp argument into a UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


RECEIPTS_OPTION = required("--receipts", "Parquet table of delivered receipts")
WORKBOOKS_OPTION = required(
    "--workbooks", "folder of XLSX files, or a *.parquet table of them"
)
ARCHIVE_OPTIONS = (
    optional("--files", "folder of archived JSON files, or a *.parquet table of them"),
    optional(
        "--archive",
        "without --files, the archive folder of a store; default: this store's",
    ),
)
OUTPUT_OPTIONS = (
    optional("--to", "a new folder for the result; default: show its first rows"),
    optional(
        "--format",
        "default: %(default)s",
        choices=("parquet", "csv"),
        default="parquet",
    ),
)


def read_input_table(store: Store, path: str, spec: schemas.TableSpec) -> DataFrame:
    """Read a Parquet input after validating its columns. Otherwise the wrong table would be read as all-null rows."""
    actual_cols = store.spark.read.parquet(path).columns
    if missing_cols := [name for name in spec.data_columns if name not in actual_cols]:
        raise SystemExit(
            f"{path} is no {spec.name} table: it lacks {', '.join(missing_cols)}."
        )
    return read_parquet(store.spark, path, spec)


def read_input_receipts(store: Store, args: Namespace) -> DataFrame:
    return read_input_table(store, args.receipts, schemas.RECEIPTS)


def read_input_messages(store: Store, args: Namespace) -> DataFrame:
    return read_input_table(store, args.messages, schemas.QUEUE_MESSAGES)


def get_workbook_source(store: Store, args: Namespace) -> FileSource:
    return _create_file_source(store, args.workbooks, schemas.INVOICE_WORKBOOKS)


def get_receipt_file_source(store: Store, args: Namespace) -> FileSource:
    return _create_file_source(store, args.files, schemas.RECEIPT_FILES)


def output(
    df: DataFrame, output_dir: str | None = None, file_format: str = "parquet"
) -> None:
    """Write a DataFrame to a new directory, or show its first rows if no directory is given."""
    if output_dir is None:
        df.show(_PREVIEW_ROWS, truncate=False)
    elif file_format == "csv":
        write_csv(df, output_dir)
    else:
        df.write.parquet(output_dir)


def _create_file_source(store: Store, path: str, spec: schemas.TableSpec) -> FileSource:
    if path.rstrip("/").endswith(".parquet"):
        return FileTable(lambda: read_input_table(store, path, spec))
    return FileFolder(store.spark, path)
