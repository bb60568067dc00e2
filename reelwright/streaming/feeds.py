"""Run a foreachBatch handler over a Structured Streaming file source."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelwright.schemas import TABLE_SCHEMAS
from reelwright.sources.store import StoredTable
from reelwright.sources.tables import fingerprint_input_files

# Takes a micro-batch and its label (an idempotency key). Spark retries an uncommitted batch with the same label.
BatchHandler = Callable[[DataFrame, str], None]

NUM_MICRO_BATCHES = 3


@dataclass(frozen=True)
class FileStreamSource:
    """A stream of Parquet files for the input table `table`, read from `inbox` and checkpointed to `checkpoint`."""

    spark: SparkSession
    table: str
    inbox: str
    checkpoint: str
    max_files_per_batch: int | None = None

    def start(
        self, handler: BatchHandler, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query from its checkpoint. Without a `trigger_interval`, process the available files and stop."""
        # By default Spark ignores files more than a week older than the newest one, which would drop late data.
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # A new checkpoint resets batch ids but also gets a new query id, so the label stays unique.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch_df, f"{query_id}-{batch_id}")

        writer = (
            reader.schema(TABLE_SCHEMAS[self.table])
            .parquet(self.inbox)
            .writeStream.foreachBatch(process_batch)
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return writer.start(checkpointLocation=self.checkpoint)

    def catch_up(self, handler: BatchHandler) -> None:
        """Process all available files, then stop."""
        self.start(handler).awaitTermination()

    def replay(
        self,
        df: DataFrame,
        order_col: str,
        handler: BatchHandler,
        num_batches: int = NUM_MICRO_BATCHES,
    ) -> None:
        """Replay `df` as micro-batches split by ranges of `order_col`, restarting the query for each one.

        Each batch is labelled, so an interrupted replay resumes from the first incomplete batch.
        """
        inbox = StoredTable(self.spark, self.inbox)
        fingerprint = fingerprint_input_files(df)
        quantiles = [i / num_batches for i in range(num_batches)]
        lower_bounds = (
            df.agg(F.percentile_approx(order_col, quantiles)).first()[0] or []
        )
        for low, high in pairwise([None, *sorted(set(lower_bounds))[1:], None]):
            label = f"{fingerprint}-{low}-{high}"
            if inbox.has(label) and high is not None:
                continue
            batch_df = df if low is None else df.filter(F.col(order_col) >= low)
            inbox.append(
                batch_df if high is None else batch_df.filter(F.col(order_col) < high),
                label,
            )
            # The files within a range are unordered, so they must all go into one micro-batch.
            replace(self, max_files_per_batch=None).catch_up(handler)
