"""Spreadsheet-compatible CSV export with a lossless round trip."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fieldtally.functions.json_text import JSON_TIMESTAMP_OPTIONS

# Keeps each file within spreadsheet row limits. Multiline CSV is not splittable, so this also bounds
# the input size of each read task.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    **JSON_TIMESTAMP_OPTIONS,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV to a new directory. Nulls become empty fields, and empty strings become quoted empty fields."""
    df.write.options(maxRecordsPerFile=ROWS_PER_FILE, **_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a directory written by ``write_csv``."""
    # Spark also reads quoted empty fields as null unless nullValue is set to a non-empty string.
    null_sentinel = uuid.uuid4().hex
    return (
        spark.read.schema(schema)
        .options(multiLine=True, nullValue=null_sentinel, **_CSV_OPTIONS)
        .csv(path)
    )
