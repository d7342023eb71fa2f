"""Parse work-queue messages: fetch requests and notifications of uploaded or archived files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    date_sub,
    get_json_object,
    lit,
    try_element_at,
    when,
)

from fieldtally.functions.json_text import is_object, parse_json
from fieldtally.functions.parsing import parse_date
from fieldtally.functions.text import decode_key
from fieldtally.functions.times import utc_date
from fieldtally.sources.ticket_service import LOOK_BACK_DAYS

ACCEPTED = "accepted"

# Error text for each rejection outcome.
MESSAGE_ERRORS = {
    "invalid_json": "the body is not one complete JSON object",
    "missing_duns": "the body names no supplier",
    "incomplete": "the body names no bucket or no key",
}


def deduplicate_messages(messages: DataFrame, *queues: str) -> DataFrame:
    """Deduplicate messages from the given queues and add a ``deliveries`` count."""
    return (
        messages.filter(col("queue_name").isin(*queues))
        .groupBy("message_id", "queue_name", "sent_at", "body")
        .agg(count("*").alias("deliveries"))
    )


def parse_fetch_requests(
    messages: DataFrame, look_back_days: int = LOOK_BACK_DAYS
) -> DataFrame:
    """Parse fetch messages, adding ``outcome`` and, if accepted, ``duns``, ``start_date`` and ``end_date``.

    A missing or invalid start defaults to ``look_back_days`` before the send date. A missing or invalid end
    leaves the range open-ended.
    """
    body = col("body")
    parsed = deduplicate_messages(messages, "fetch").withColumn(
        "asked", parse_json(body, "duns string, start_date string, end_date string")
    )
    outcome = (
        when(~is_object(body), "invalid_json")
        .when(col("asked.duns") != "", ACCEPTED)
        .otherwise("missing_duns")
    )
    default_start = date_sub(utc_date("sent_at"), look_back_days)
    request_columns = {
        "duns": col("asked.duns"),
        "start_date": coalesce(parse_date("asked.start_date"), default_start),
        "end_date": parse_date("asked.end_date"),
    }
    return _with_outcome_columns(
        parsed.withColumn("outcome", outcome), request_columns
    ).drop("asked")


def parse_file_notifications(messages: DataFrame, *queues: str) -> DataFrame:
    """Parse file notifications, adding ``outcome`` and, if accepted, ``bucket`` and the decoded ``file_key``.

    Upload messages are S3 events, of which only the first record is used. Replay messages are flat JSON objects.
    """
    body = col("body")

    def extract_field(event_path: str, flat_path: str):
        event_value = when(
            col("queue_name") == "upload", get_json_object(body, event_path)
        )
        return event_value.otherwise(get_json_object(body, flat_path))

    parsed = deduplicate_messages(messages, *queues).withColumns(
        {
            "bucket": extract_field("$.Records[0].s3.bucket.name", "$.bucket"),
            "file_key": extract_field("$.Records[0].s3.object.key", "$.key"),
        }
    )
    outcome = (
        when(~is_object(body), "invalid_json")
        .when((col("bucket") != "") & (col("file_key") != ""), ACCEPTED)
        .otherwise("incomplete")
    )
    file_columns = {"bucket": col("bucket"), "file_key": decode_key(col("file_key"))}
    return _with_outcome_columns(parsed.withColumn("outcome", outcome), file_columns)


def _with_outcome_columns(messages: DataFrame, columns: dict) -> DataFrame:
    """Populate ``columns`` for accepted messages and ``error_text`` for rejected ones."""
    outcome = col("outcome")
    error_map = create_map(
        *(lit(text) for error in MESSAGE_ERRORS.items() for text in error)
    )
    accepted_columns = {
        name: when(outcome == ACCEPTED, value) for name, value in columns.items()
    }
    return messages.withColumns(
        {**accepted_columns, "error_text": try_element_at(error_map, outcome)}
    )
