"""Helpers for reading feeds as file streams and writing streams to the warehouse."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chalkline.operators.frames import union_all
from chalkline.sources.schemas import FEEDS
from chalkline.sources.store import StoredTable


class StreamingTable(NamedTuple):
    """A stored table and the streaming query that updates it."""

    table: StoredTable
    query: StreamingQuery

    def drained(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.table.read()


def read_feed_stream(
    spark: SparkSession,
    input_dir: str,
    feed: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory using the feed's declared schema."""
    reader = spark.readStream.schema(FEEDS[feed])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(input_dir).select(*FEEDS[feed].names)


def start_stream(
    stream_df: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame, str], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch.

    With a ``trigger_interval`` such as ``5 minutes``, the query runs on that schedule. Otherwise it
    processes all available data and stops.

    On restart, Spark resumes from the checkpoint and replays the last batch with the same batch ID.
    ``process_batch`` passes that ID to every table it updates so that the writes are idempotent.
    """
    # A stateful stream's own session has adaptive query execution disabled, so it would not split skewed keys.
    # Unioning each batch onto this empty DataFrame makes the caller's session plan it instead.
    caller_session_df = stream_df.sparkSession.range(0).select()

    def run_batch(batch_df: DataFrame, batch_number: int) -> None:
        # Batch numbers reset with a new checkpoint, but the query ID changes too, so the pair is unique.
        query_id = stream_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(
            union_all([caller_session_df, batch_df]), f"{query_id}/{batch_number}"
        )

    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(run_batch)
        .trigger(**trigger)
        .start()
    )
