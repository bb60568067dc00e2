"""Row-level diffs between table snapshots. No primary key is required."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwright.operators.joins import split_by_bloom_filter
from reelwright.runtime import scratch_table

_COPIES_PER_CHUNK = 100_000

# The default JSON formats truncate timestamps to milliseconds.
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def _row_hash() -> Column:
    return F.unhex(F.sha2(F.to_json("row", _JSON_TIMESTAMP_OPTIONS), 256))


def _hash_rows(df: DataFrame, schema: StructType) -> DataFrame:
    """Align `df` to `schema` and return (row, digest). Columns that are missing or differ in type become null."""
    source_types = dict(df.dtypes)
    values = (
        (
            df[field.name]
            if source_types.get(field.name) == field.dataType.simpleString()
            else F.lit(None)
        )
        for field in schema
    )
    return df.select(
        F.struct(*values).cast(schema.toNullable()).alias("row")
    ).withColumn("digest", _row_hash())


def difference(base: DataFrame, current: DataFrame, *later: DataFrame) -> DataFrame:
    """Return (row, before, after) for each distinct row whose count differs between snapshots.

    Each `later` snapshot adds its own count column. Comparison is null-safe and uses all of `current`'s
    columns; columns missing from `base` are treated as null. Only 256-bit digests are aggregated. Changed
    rows are then fetched from the last snapshot that contains them, and no other snapshot is rescanned.
    """
    snapshots = (base, current, *later)
    hashed = [
        _hash_rows(df, current.schema).withColumn("state", F.lit(i))
        for i, df in enumerate(snapshots)
    ]
    count_cols = ["before", "after", *(f"after_{i}" for i in range(2, len(hashed)))]
    in_snapshot = {name: F.col("state") == i for i, name in enumerate(count_cols)}
    all_rows = reduce(DataFrame.union, hashed)
    counts = all_rows.groupBy("digest").agg(
        *(F.count_if(in_snapshot[name]).alias(name) for name in count_cols)
    )

    last_snapshot = F.greatest(
        *(F.when(F.col(name) > 0, i) for i, name in enumerate(count_cols))
    )
    counts = counts.withColumn(
        "state", F.when(F.least(*count_cols) != F.greatest(*count_cols), last_snapshot)
    )
    observation = Observation()
    max_copies = F.max(sum(map(F.col, count_cols))).alias("copies")
    fetch_counts = (F.count_if(in_snapshot[name]).alias(name) for name in count_cols)
    changed = scratch_table(
        counts.observe(observation, max_copies, *fetch_counts).filter(
            "state IS NOT NULL"
        )
    )
    if observation.get["copies"] == 1:
        # Every row is unique across all snapshots (e.g. after adding a populated column), so skip the lookup.
        return all_rows.select(
            "row", *(in_snapshot[name].cast("long").alias(name) for name in count_cols)
        )

    source_rows = all_rows.filter(
        F.col("state").isin(
            [i for i, name in enumerate(count_cols) if observation.get[name]]
        )
    )
    bloom_key = F.xxhash64("state", "digest")
    candidates, _ = split_by_bloom_filter(
        source_rows.withColumn("place", bloom_key),
        changed.withColumn("place", bloom_key),
        "place",
    )
    return (
        candidates.dropDuplicates(["digest"])
        .join(changed, "digest")
        .select("row", *count_cols)
    )


def compute_diffs(base: DataFrame, snapshots: Sequence[DataFrame]) -> list[DataFrame]:
    """Diff `base` against each of `snapshots` with a single `difference` call. The snapshots must share a schema."""
    combined_diff = scratch_table(difference(base, *snapshots))
    return [
        combined_diff.select("row", "before", F.col(count_col).alias("after")).filter(
            "before <> after"
        )
        for count_col in combined_diff.drop("row", "before").columns
    ]


def expand_diff(diff: DataFrame) -> DataFrame:
    """Expand a `difference` result to one row per changed copy, with `change` set to 'added' or 'removed'."""
    delta = F.col("after") - F.col("before")
    change_type = F.when(delta > 0, "added").otherwise("removed")
    return _repeat_rows(diff, F.abs(delta)).select(change_type.alias("change"), "row.*")


def apply_diff(
    base: DataFrame, diff: DataFrame, covers_base: bool = False
) -> DataFrame:
    """Reconstruct a later snapshot, with that snapshot's schema, from `base` and a stored `difference` result.

    Set `covers_base` if every row of `base` appears in `diff`, in which case `diff` contains the whole snapshot.
    """
    if covers_base:
        return _repeat_rows(diff, F.col("after")).select("row.*")
    hashed = _hash_rows(base, diff.schema["row"].dataType)
    candidates, unchanged = split_by_bloom_filter(
        hashed, diff.filter("before > 0").withColumn("digest", _row_hash()), "digest"
    )
    # Aggregate instead of joining to avoid skew: a join would send every duplicate of a row to one task.
    deltas = candidates.select("row", F.lit(1).alias("copies")).union(
        diff.selectExpr("row", "after - before")
    )
    rebuilt = _repeat_rows(
        deltas.groupBy("row").agg(F.sum("copies").alias("copies")), F.col("copies")
    )
    return unchanged.select("row.*").union(rebuilt.select("row.*"))


def _repeat_rows(df: DataFrame, count: Column) -> DataFrame:
    """Repeat each row `count` times. Large counts are split into chunks and spread across tasks."""
    chunks = (
        df.filter(count > 1)
        .withColumn(
            "_done",
            F.explode(F.sequence(F.lit(0), count - 1, F.lit(_COPIES_PER_CHUNK))),
        )
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
    )
    copy_indices = F.sequence(
        F.lit(1), F.least(count - F.col("_done"), F.lit(_COPIES_PER_CHUNK))
    )
    return df.filter(count == 1).union(
        chunks.withColumn("_copy", F.explode(copy_indices)).select(*df.columns)
    )
