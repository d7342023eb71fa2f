"""Archive recorded ticket service calls without losing any response data."""

from contextlib import nullcontext
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from fieldtally.schemas import SERVICE_RESPONSES
from fieldtally.scratch import stage, staged
from fieldtally.sinks import archive, quarantine
from fieldtally.sinks.store import Store
from fieldtally.sources.responses import (
    is_failed_call,
    classify_calls,
    parse_calls,
    paginate_responses,
)
from fieldtally.steps import run_concurrently

DEAD_REQUESTS = replace(SERVICE_RESPONSES, name="dead_requests", key=("call_id",))


def archive_responses(
    store: Store, calls: DataFrame, *, pages: DataFrame | None = None
) -> None:
    """Archive the responses of successful calls and quarantine any content that is not a receipt.

    If those calls' ``pages`` are already staged, pass them to avoid reading the calls again.
    """
    with (
        staged(paginate_responses(calls.filter(~is_failed_call())))
        if pages is None
        else nullcontext(pages)
    ) as response_pages:
        run_concurrently(
            store.spark,
            lambda: archive.write_archive(response_pages, store.archive),
            lambda: quarantine.set_aside(
                store, quarantine.malformed_payloads(response_pages)
            ),
        )


def archive_calls(store: Store, calls: DataFrame) -> DataFrame:
    """Archive responses and dead-letter the last call of each request that failed three times to ``dead_requests``.

    Returns every call with its attempt number, outcome and a summary of its archived data. This job is idempotent.
    """
    with staged(parse_calls(calls)) as parsed_calls:
        classified_calls, _ = run_concurrently(
            store.spark,
            lambda: stage(classify_calls(parsed_calls)),
            lambda: archive_responses(
                store, calls, pages=parsed_calls.filter("NOT failed")
            ),
        )
    dead_letter_table = store.table(DEAD_REQUESTS)
    new_dead_letters = classified_calls.filter("is_dead").join(
        dead_letter_table.read(), "call_id", "left_anti"
    )
    dead_letter_table.insert(calls.join(new_dead_letters, "call_id", "left_semi"))

    archive_summary = archive.summarize_calls(
        archive.read_pages(store.spark, store.archive).dropna(subset="call_id")
    )
    outcome = (
        when(col("is_dead"), "dead_letter")
        .when(col("failed"), "failed")
        .otherwise(col("outcome"))
    )
    call_summary = classified_calls.join(archive_summary, "call_id", "left").withColumn(
        "outcome", outcome
    )
    return call_summary.drop("failed", "is_dead")
