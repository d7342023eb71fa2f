"""Detect ingestion gaps: dates not covered by a fetch request, and workbooks without an upload notification."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, date_diff, date_sub, when

from fieldtally.functions.times import utc_date
from fieldtally.sources.messages import parse_fetch_requests, parse_file_notifications


def find_coverage_gaps(messages: DataFrame) -> DataFrame:
    """Return the date ranges that no request covers between each supplier's first and last covered day.

    Weekly look-back windows have no overlap, so every missed run leaves a gap.
    """
    last_day = coalesce("end_date", utc_date("sent_at"))
    # Aggregate to one range per start date, so window partition size is bounded by days rather than requests.
    ranges = (
        parse_fetch_requests(messages)
        .groupBy("duns", "start_date")
        .agg(F.max(last_day).alias("last_day"))
        .filter(col("start_date") <= col("last_day"))
    )
    preceding_window = (
        Window.partitionBy("duns")
        .orderBy("start_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = ranges.select(
        "duns",
        date_add(F.max("last_day").over(preceding_window), 1).alias("gap_start"),
        date_sub("start_date", 1).alias("gap_end"),
    )
    return gaps.withColumn("gap_days", date_diff("gap_end", "gap_start") + 1).filter(
        col("gap_days") > 0
    )


def find_upload_gaps(messages: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Find workbooks with no notification (``never_announced``) and notifications with no file (``missing_file``).

    Each row includes the earliest upload or notification time. Workbooks are not opened.
    A message-driven load silently skips workbooks with no notification.
    """
    notifications = (
        parse_file_notifications(messages, "upload")
        .select("file_key", "sent_at")
        .dropna()
    )
    uploaded_at = F.min("uploaded_at")
    sent_at = F.min("sent_at")
    problem = when(sent_at.isNull(), "never_announced").when(
        uploaded_at.isNull(), "missing_file"
    )
    return (
        notifications.unionByName(
            workbooks.select("file_key", "uploaded_at"), allowMissingColumns=True
        )
        .groupBy("file_key")
        .agg(problem.alias("problem"), coalesce(uploaded_at, sent_at).alias("since"))
        .filter(col("problem").isNotNull())
    )
