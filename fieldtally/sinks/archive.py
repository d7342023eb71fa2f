"""The archive of raw responses, used to repair or rebuild the store and to backfill new columns.

The format is JSON Lines, partitioned by fetch date. Each line identifies a response and holds one page of it, as
split by ``sources.responses``. Payloads are verbatim except for line breaks. Writes append only new pages.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    flatten,
    from_json,
    inline_outer,
    json_object_keys,
    length,
    lit,
    max_by,
    min_by,
    replace,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    substring_index,
    to_json,
    transform,
    url_encode,
    when,
)
from pyspark.sql.types import DateType

from fieldtally import filesystem
from fieldtally.functions.archive_names import archive_name
from fieldtally.functions.json_text import JSON_TIMESTAMP_OPTIONS
from fieldtally.functions.parsing import parse_date
from fieldtally.functions.times import utc_date, format_utc
from fieldtally.operators.constraints import empty_dataframe
from fieldtally.schemas import RECEIPT, TEXT, record
from fieldtally.sources.receipt_files import parse_receipts, filter_receipt_rows
from fieldtally.sources.responses import (
    RESPONSE_KEY_COLUMNS,
    has_receipts,
    is_malformed,
)

_LINE_SCHEMA = record(value=TEXT, fetch_date=DateType())
_HEADER_SCHEMA = "supplier_duns string, fetched_at timestamp, call_id bigint, archive_name string, positions array<int>"
# Separates a line's header from its payload. Safe to split on because quotes in header strings are escaped.
_PAYLOAD_FIELD_PREFIX = ',"receipts":'


def write_archive(pages: DataFrame, archive_dir: str) -> None:
    """Append pages that are not yet archived. Only matching ``fetch_date`` partitions are checked for duplicates."""
    spark = pages.sparkSession
    name = archive_name(col("supplier_duns"), col("fetched_at")).alias("archive_name")
    header = rtrim(
        to_json(
            struct(*RESPONSE_KEY_COLUMNS, name, "positions"), JSON_TIMESTAMP_OPTIONS
        ),
        lit("}"),
    )
    payload = replace(replace("payload", lit("\n"), lit(" ")), lit("\r"), lit(" "))
    line = concat(header, lit(_PAYLOAD_FIELD_PREFIX), payload, lit("}"))
    lines = pages.select(
        line.alias("value"), utc_date("fetched_at").alias("fetch_date")
    )
    if filesystem.exists(spark, archive_dir):
        existing_digests = _filter_by_fetch_dates(
            lines, _read_lines(spark, archive_dir)
        ).select(sha2("value", 256).alias("digest"))
        lines = lines.join(
            existing_digests, sha2("value", 256) == col("digest"), "left_anti"
        )
    lines.write.partitionBy("fetch_date").mode("append").text(archive_dir)


def read_pages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the archived pages. Filter the result on ``fetch_date`` for partition pruning."""
    header = substring_index("value", _PAYLOAD_FIELD_PREFIX, 1)
    payload_start = length(header) + len(_PAYLOAD_FIELD_PREFIX) + 1
    lines = _read_lines(spark, archive_dir).select(
        from_json(
            concat(header, lit("}")),
            _HEADER_SCHEMA,
            {"mode": "FAILFAST", **JSON_TIMESTAMP_OPTIONS},
        ).alias("head"),
        substring("value", payload_start, length("value") - payload_start).alias(
            "payload"
        ),
        "fetch_date",
    )
    return lines.select("head.*", "payload", "fetch_date")


def response_key() -> Column:
    """Build the response key used in replay messages: ``<day>/<time>/<call id, if any>/<supplier id>``."""
    timestamp = format_utc(col("fetched_at"), "yyyy-MM-dd/HHmmss.SSSSSS")
    return concat_ws(
        "/",
        timestamp,
        coalesce(col("call_id").cast("string"), lit("-")),
        "supplier_duns",
    )


def read_pages_by_key(
    spark: SparkSession, archive_dir: str, file_keys: DataFrame
) -> DataFrame:
    """Read the pages whose ``response_key`` matches a ``file_key`` in ``file_keys``."""
    keys = (
        file_keys.select(
            "file_key", parse_date("left(file_key, 10)").alias("fetch_date")
        )
        .dropna()
        .distinct()
    )
    return _filter_by_fetch_dates(keys, read_pages(spark, archive_dir)).join(
        keys, response_key() == col("file_key"), "left_semi"
    )


def parse_pages(
    pages: DataFrame, fields: Sequence[str] = tuple(RECEIPT.names)
) -> DataFrame:
    """Parse pages into the schema of parsed receipt files, so both can be replayed the same way.

    A page without receipts yields one row with a null ``item_pos``, and with ``broken_body`` set if it is malformed.
    """
    receipts = when(
        has_receipts(), arrays_zip("positions", parse_receipts(col("payload"), fields))
    )
    return pages.select(
        response_key().alias("file_key"),
        "supplier_duns",
        "fetched_at",
        when(is_malformed(), col("payload")).alias("broken_body"),
        inline_outer(receipts).alias("item_pos", "receipt"),
    )


def find_response(
    pages: DataFrame, supplier_duns: str, fetched_at: datetime
) -> DataFrame:
    """Return the receipts fetched for the given supplier at ``fetched_at``."""
    pages_for_date = pages.filter(
        col("fetch_date") == fetched_at.astimezone(UTC).date()
    )
    is_match = (col("supplier_duns") == supplier_duns) & (
        col("fetched_at") == fetched_at
    )
    return filter_receipt_rows(parse_pages(pages_for_date.filter(is_match))).select(
        "item_pos", "receipt"
    )


def list_responses(pages: DataFrame) -> DataFrame:
    """Return one row per archived response, with its receipt and action counts and its first and last item IDs."""
    response_columns = ["file_key", "supplier_duns", "fetched_at"]
    action_count = coalesce(array_size("receipt.actions"), lit(0))
    return (
        parse_pages(pages, ["itemID", "actions"])
        .select(
            *response_columns,
            "item_pos",
            "receipt.itemID",
            action_count.alias("action_count")
        )
        .distinct()
        .groupBy(
            *response_columns,
            archive_name(col("supplier_duns"), col("fetched_at")).alias("archive_name")
        )
        .agg(
            count("item_pos").alias("receipt_count"),
            F.sum("action_count").alias("action_count"),
            min_by("itemID", "item_pos").alias("first_item_id"),
            max_by("itemID", "item_pos").alias("last_item_id"),
        )
        .drop("file_key")
    )


def summarize_calls(pages: DataFrame) -> DataFrame:
    """Return the ``outcome`` per ``call_id`` and, if delivered, its receipt count, rejected count and field names."""
    json_objects = from_json(
        when(has_receipts(), col("payload")).otherwise("[]"), "array<string>"
    )
    field_names = array_distinct(
        flatten(transform(json_objects, lambda obj: json_object_keys(obj)))
    )
    is_delivered = F.max(size("positions")) > 0

    def count_elements(condition: Column) -> Column:
        return when(
            is_delivered, F.sum(when(condition, size("positions")).otherwise(0))
        )

    outcome = (
        when(is_delivered, "delivered")
        .when(bool_or(is_malformed()), "malformed")
        .otherwise("empty")
    )
    all_field_names = sort_array(array_distinct(flatten(collect_set(field_names))))
    return pages.groupBy("call_id").agg(
        outcome.alias("outcome"),
        count_elements(has_receipts()).alias("receipt_count"),
        count_elements(~has_receipts()).alias("rejected_count"),
        when(is_delivered, array_join(all_field_names, ",")).alias("field_names"),
    )


def build_replay_messages(
    pages: DataFrame, bucket: str, sent_at: datetime
) -> DataFrame:
    """Build one replay queue message per archived response."""
    keys = pages.select(response_key().alias("key")).distinct()
    return keys.select(
        sha2("key", 256).alias("message_id"),
        lit("replay").alias("queue_name"),
        lit(sent_at).alias("sent_at"),
        to_json(
            struct(lit(bucket).alias("bucket"), url_encode("key").alias("key"))
        ).alias("body"),
    )


def _read_lines(spark: SparkSession, archive_dir: str) -> DataFrame:
    if filesystem.exists(spark, archive_dir) and not any(
        "=" in name for name in filesystem.list_child_names(spark, archive_dir)
    ):
        return empty_dataframe(spark, _LINE_SCHEMA)
    return spark.read.schema(_LINE_SCHEMA).text(archive_dir)


def _filter_by_fetch_dates(dates_df: DataFrame, archive_df: DataFrame) -> DataFrame:
    """Filter ``archive_df`` to the fetch dates in ``dates_df``. Only one row per date is collected to the driver."""
    fetch_dates = [
        fetch_date
        for (fetch_date,) in dates_df.select("fetch_date").distinct().collect()
    ]
    return archive_df.filter(col("fetch_date").isin(fetch_dates))
