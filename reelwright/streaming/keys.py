"""Look up a batch's keys in a stored table, at a cost that scales with the batch rather than the table.

The table's keys are indexed in LSM-style *runs* under its directory. Each run is partitioned by the leading
bits of the key's hash, so a lookup reads only the partitions that the batch's keys hash to. A new run is
compacted with earlier runs up to twice its size, which keeps the number of runs logarithmic. The latest
few small writes are not indexed and are read directly from the table.
"""

from __future__ import annotations

from functools import reduce
from pathlib import PurePosixPath
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.sources import files
from reelwright.sources.store import StoredSet, StoredTable
from reelwright.sources.tables import input_size_at_most

MAX_LOOSE_WRITES = 8
MAX_UNINDEXED_BYTES = 32 * 2**20
KEYS_PER_PARTITION = 2**18


class _IndexRun(NamedTuple):
    folder: str
    size: int
    bits: int

    def partition(self, key: str) -> Column:
        return F.shiftrightunsigned(
            F.shiftrightunsigned(F.xxhash64(key), 1), 63 - self.bits
        )

    def keys_near(self, lookup_keys: DataFrame) -> DataFrame:
        """Read all keys from the partitions that the single-column DataFrame `lookup_keys` hashes to."""
        spark, (key,) = lookup_keys.sparkSession, lookup_keys.columns
        partition_ids = (
            lookup_keys.select(self.partition(key)).distinct().collect()
            if self.bits
            else [(0,)]
        )
        paths = (
            f"{self.folder}/_partition={partition_id}"
            for (partition_id,) in partition_ids
        )
        return spark.read.schema(lookup_keys.schema).parquet(
            *(path for path in paths if files.exists(spark, path))
        )


def _add_run(
    index: StoredSet, runs: list[_IndexRun], keys: DataFrame, last_write: int
) -> list[_IndexRun]:
    runs, size, (key,) = list(runs), keys.count(), keys.columns
    while runs and runs[-1].size <= 2 * size:
        previous_run = runs.pop()
        keys = keys.union(
            index.spark.read.schema(keys.schema)
            .parquet(previous_run.folder)
            .select(key)
        )
        size += previous_run.size
    with index.replacing() as version:
        runs.append(
            _IndexRun(
                f"{version.folder}/keys",
                size,
                (size // KEYS_PER_PARTITION).bit_length(),
            )
        )
        partitioned_df = (
            keys.distinct()
            .withColumn("_partition", runs[-1].partition(key))
            .repartition("_partition")
        )
        partitioned_df.write.parquet(
            runs[-1].folder, partitionBy="_partition", compression="zstd"
        )
        version.properties.update(runs=runs, last_write=last_write)
    return runs


def _open_key_index(table: StoredTable, key: str) -> StoredSet:
    return StoredSet(table.spark, f"{table.path}/keys-{key}")


def list_superseded_runs(table: StoredTable, key: str) -> list[str]:
    """Return the directories of runs that were compacted into later ones and can be cleaned up."""
    index = _open_key_index(table, key)
    if not index.exists():
        return []
    active_versions = {
        PurePosixPath(_IndexRun(*run).folder).parent.name
        for run in index.current().properties["runs"]
    }
    return [
        folder
        for folder in index.superseded()
        if PurePosixPath(folder).name not in active_versions
    ]


def find_existing_keys(table: StoredTable, batch_df: DataFrame, key: str) -> DataFrame:
    """Return the values of `key` in `batch_df` that already exist in `table`, regardless of which job wrote them."""
    index = _open_key_index(table, key)
    state = (
        index.current().properties if index.exists() else {"runs": [], "last_write": 0}
    )
    new_writes = table.writes_after(state["last_write"])
    runs, unindexed_dfs = (
        [] if new_writes.replaced else [_IndexRun(*run) for run in state["runs"]]
    ), [new_writes.rows.select(key)]
    if new_writes.folders > MAX_LOOSE_WRITES or (
        new_writes.folders
        and not input_size_at_most(new_writes.rows, MAX_UNINDEXED_BYTES)
    ):
        runs = _add_run(index, runs, unindexed_dfs.pop(), new_writes.last_number)
    lookup_keys = batch_df.select(key).distinct()
    return reduce(
        DataFrame.union, unindexed_dfs + [run.keys_near(lookup_keys) for run in runs]
    ).join(lookup_keys, key, "left_semi")
