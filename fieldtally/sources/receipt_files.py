"""Read raw archive files, each containing one response as a JSON array of receipts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_json,
    make_valid_utf8,
    posexplode_outer,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from fieldtally.functions.archive_names import archived_at, archived_supplier
from fieldtally.functions.json_text import (
    is_empty_json,
    is_array_of_objects,
    parse_json,
)
from fieldtally.schemas import RECEIPT, RECEIPT_FILES, TEXT, record
from fieldtally.sources.tables import get_file_table

MALFORMED_FILE_ERROR = "the body is not one complete JSON array of objects"


def read_receipt_file_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read receipt files stored in a table of ``file_key`` and ``body``."""
    return get_file_table(spark, data_dir, RECEIPT_FILES).read_all()


def decode_files(files: DataFrame) -> DataFrame:
    """Normalize files to ``file_key`` and ``body``, decoding binary ``content`` as UTF-8 if present."""
    body = (
        make_valid_utf8(col("content").cast("string"))
        if "content" in files.columns
        else col("body")
    )
    return files.select("file_key", body.alias("body"))


def parse_receipts(
    json_array: Column, fields: Sequence[str] = tuple(RECEIPT.names)
) -> Column:
    """Parse the given ``fields`` from a valid JSON array of objects.

    Array fields are parsed per element, so a malformed element becomes null without affecting the others.
    """
    field_types = {name: RECEIPT[name].dataType for name in fields}
    array_fields = [
        name
        for name, data_type in field_types.items()
        if isinstance(data_type, ArrayType)
    ]
    receipts = parse_json(
        json_array,
        ArrayType(record(**field_types | dict.fromkeys(array_fields, ArrayType(TEXT)))),
    )

    def parse_elements(elements: Column, array_type: ArrayType) -> Column:
        return transform(
            elements,
            lambda text: when(
                text.startswith("{"), from_json(text, array_type.elementType)
            ),
        )

    def parse_array_fields(receipt: Column) -> Column:
        return struct(
            *(
                (
                    parse_elements(receipt[name], field_types[name])
                    if name in array_fields
                    else receipt[name]
                ).alias(name)
                for name in fields
            )
        )

    return transform(receipts, parse_array_fields) if array_fields else receipts


def is_broken(body: Column) -> Column:
    """Return whether a file body is malformed: neither an empty response nor a JSON array of objects."""
    return ~(is_empty_json(body) | is_array_of_objects(body))


def parse_receipt_files(
    files: DataFrame, fields: Sequence[str] = tuple(RECEIPT.names)
) -> DataFrame:
    """Parse each file once, producing one row per receipt or a placeholder row if it has none.

    Receipt rows have ``item_pos`` and a ``receipt`` struct with the given ``fields``. Malformed files have
    ``broken_body`` instead. ``supplier_duns`` and ``fetched_at`` are derived from the file name.
    """
    body = col("body")
    validated = decode_files(files).withColumn("is_readable", is_array_of_objects(body))
    parsed = validated.select(
        "file_key",
        archived_supplier("file_key").alias("supplier_duns"),
        archived_at("file_key").alias("fetched_at"),
        when(~col("is_readable") & ~is_empty_json(body), body).alias("broken_body"),
        when(col("is_readable"), parse_receipts(body, fields)).alias("receipts"),
    )
    return parsed.select(
        "*", posexplode_outer("receipts").alias("item_pos", "receipt")
    ).drop("receipts")


def filter_receipt_rows(parsed_files: DataFrame) -> DataFrame:
    """Keep receipt rows, dropping the placeholders for empty or malformed files."""
    return parsed_files.filter(col("item_pos").isNotNull()).drop("broken_body")
