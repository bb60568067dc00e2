"""Shared Spark utilities: shared storage, reliable checkpointing and size checks."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batch = TypeVar("Batch", pa.RecordBatch, pa.Array)
Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 * 2**20
MAX_CONCURRENT_JOBS = 8
MAX_BATCH_ROWS = 1024


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="reelwright-"))
    return context.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return `out_dir` if given, otherwise a unique path under the shared root."""
    return out_dir or f"{shared_root(spark).rstrip('/')}/reelwright-{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which jobs also use to size buckets."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialise(frame: DataFrame) -> DataFrame:
    """Checkpoint `frame` to shared storage so the result survives executor loss."""
    spark = frame.sparkSession
    root = shared_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return frame.checkpoint()


def scratch_table(frame: DataFrame) -> DataFrame:
    """Materialise `frame` as Parquet, giving downstream steps column pruning and accurate size statistics."""
    return _write_and_reload(frame, resolve_output_dir(frame.sparkSession))


def _write_and_reload(frame: DataFrame, path: str) -> DataFrame:
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


class RollingTable:
    """A `scratch_table` that retains only its latest version on disk."""

    def __init__(self) -> None:
        self._own_folder: str | None = None

    def replace(self, frame: DataFrame) -> DataFrame:
        """Write `frame` to a new directory, then delete the previous version, which `frame` may read from."""
        spark = frame.sparkSession
        path = resolve_output_dir(spark)
        stored_df = _write_and_reload(frame, path)
        if self._own_folder:
            previous_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
                self._own_folder
            )
            previous_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                previous_path, True
            )
        self._own_folder = path
        return stored_df


def release_shuffles(spark: SparkSession) -> None:
    """Trigger a JVM garbage collection on the driver, since Spark only cleans up unused shuffle files after one."""
    spark._jvm.System.gc()


def collect_if_small(frame: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect `frame` as an Arrow table, or return None if it exceeds `max_rows`. Fetches at most one extra row."""
    rows = frame.limit(max_rows + 1).toArrow()
    return rows if rows.num_rows <= max_rows else None


def broadcast_or_none(frame: DataFrame) -> DataFrame | None:
    """Return `frame` with a broadcast hint, or None if it exceeds the broadcast limits. Assumes narrow rows."""
    rows = collect_if_small(frame, MAX_BROADCAST_ROWS)
    if rows is None or rows.nbytes > MAX_BROADCAST_BYTES:
        return None
    return F.broadcast(frame.sparkSession.createDataFrame(rows, frame.schema))


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Broadcast `frame` if it is small, otherwise checkpoint it and hint a sort-merge join. Assumes narrow rows."""
    broadcast_df = broadcast_or_none(frame)
    return materialise(frame).hint("merge") if broadcast_df is None else broadcast_df


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few literal rows, such as a log entry, without starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def slice_batches(
    batches: Iterable[Batch], rows: int = MAX_BATCH_ROWS
) -> Iterator[Batch]:
    """Slice `batches` to at most `rows` rows each, for work that needs far more memory than its input."""
    for batch in batches:
        yield from (batch.slice(offset, rows) for offset in range(0, len(batch), rows))


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so small tables don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
