"""Helpers for reading streams, starting streaming queries and replaying a stored table as a stream."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fieldtally import filesystem
from fieldtally.schemas import TableSpec
from fieldtally.scratch import own_folder
from fieldtally.sources.files import file_stream_reader


def utc_now() -> datetime:
    return datetime.now(UTC).replace(microsecond=0)


@dataclass(frozen=True)
class StreamSettings:
    """Configuration for a streaming query.

    Without a trigger ``interval`` such as ``"5 minutes"``, the query processes all available data and stops.
    ``state_partitions`` applies to jobs that use Spark's state store; the first run fixes it for the lifetime
    of the checkpoint. It defaults to the session's shuffle partition count.
    """

    checkpoint: str
    interval: str | None = None
    clock: Callable[[], datetime] = utc_now
    state_partitions: int | None = None

    def start(
        self, stream: DataFrame, process_batch: Callable[[DataFrame], object]
    ) -> StreamingQuery:
        """Start the query or resume it from the checkpoint. ``process_batch`` must be idempotent."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode("update").foreachBatch(
            lambda batch, _: process_batch(batch)
        )
        return writer.trigger(**trigger).start(checkpointLocation=self.checkpoint)


def read_folder_stream(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder, oldest first, using the declared schema."""
    return (
        file_stream_reader(spark, files_per_batch).schema(spec.schema).parquet(folder)
    )


def replay_table(
    df: DataFrame,
    spec: TableSpec,
    arrival_order: Sequence[str],
    start_query: Callable[[DataFrame, str], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay stored rows through a streaming job in batches, ordered by the ``arrival_order`` columns.

    ``start_query`` takes the stream and a checkpoint folder. It is called after each batch has landed, so
    the job stops and resumes from its checkpoint every time, as it would under a scheduler.
    """
    spark = df.sparkSession
    with own_folder(spark, "replay") as folder:
        df.repartitionByRange(
            max(num_batches, df.rdd.getNumPartitions()), *arrival_order
        ).write.parquet(f"{folder}/waiting")
        files = [
            name
            for name in filesystem.list_child_names(spark, f"{folder}/waiting")
            if name.startswith("part-")
        ]
        filesystem.make_folder(spark, f"{folder}/landing")
        for _, batch in groupby(
            enumerate(files),
            lambda indexed_file: indexed_file[0] * num_batches // len(files),
        ):
            for _, name in batch:
                filesystem.move(
                    spark, f"{folder}/waiting/{name}", f"{folder}/landing/{name}"
                )
            start_query(
                read_folder_stream(spark, f"{folder}/landing", spec),
                f"{folder}/checkpoint",
            ).awaitTermination()
