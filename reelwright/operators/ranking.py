"""Top-k selection, ranking and dense id assignment, without sorting a whole table in a single task."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwright.runtime import create_literal_df, materialise, shuffle_partitions

Order = Sequence[Column | str]

_BUCKETS_PER_PARTITION = 8


def top_k(
    df: DataFrame,
    k: int,
    order_by: Order,
    partition_by: Sequence[str] = (),
    skip: int = 0,
) -> DataFrame:
    """Return the top `k` rows per `partition_by` group after skipping the first `skip`, with a 1-based `rank`.

    Each task keeps only its local top rows per group, so little data is shuffled even for a skewed group.
    """
    if not partition_by:
        df = df.orderBy(*order_by).limit(skip + k)
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    ranked_df = df.withColumn("rank", row_number).filter(F.col("rank") <= skip + k)
    return (
        ranked_df.withColumn("rank", F.col("rank") - skip).filter(F.col("rank") > 0)
        if skip
        else ranked_df
    )


def with_global_row_number(
    df: DataFrame,
    output_column: str,
    order_by: Order,
    within: str | None = None,
    after: int = 0,
) -> DataFrame:
    """Add `output_column`: a consecutive row number in `order_by` order, starting at `after` + 1.

    The rows are range-partitioned and sorted, and each partition is offset by the sizes of those before it.
    `within` names a low-cardinality string column; numbering restarts for each of its values.
    """
    label = F.col(within) if within else F.lit("")
    # Range bounds are sampled, so the sorted rows must be materialised before they are counted.
    sorted_df = materialise(
        df.withColumn("_label", label)
        .orderBy("_label", *order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_slot": F.monotonically_increasing_id()}
        )
    )
    partition_stats = (
        sorted_df.groupBy("_label", "_range")
        .agg(F.min("_slot"), F.count("*"))
        .collect()
    )
    running_counts, offsets = Counter(), []
    for group_label, partition_id, min_row_id, row_count in sorted(partition_stats):
        offsets.append(
            (
                group_label,
                partition_id,
                after + 1 + running_counts[group_label] - min_row_id,
            )
        )
        running_counts[group_label] += row_count
    offsets_df = create_literal_df(
        df.sparkSession, offsets, "_label string, _range int, _shift bigint"
    )
    joined_df = sorted_df.join(F.broadcast(offsets_df), ["_label", "_range"])
    return joined_df.select(
        *df.columns, (F.col("_slot") + F.col("_shift")).alias(output_column)
    )


def allocate_id_ranges(
    df: DataFrame, key: Sequence[str], id_counts: Mapping[str, Column], after: int = 0
) -> DataFrame:
    """Allocate each row a range of consecutive ids from each of several sequences.

    `id_counts` maps a new column to the number of ids that a row needs; the column receives the
    first id of the range. The ranges start at `after` + 1 and have no gaps. Rows are numbered within
    hash buckets of their unique `key`, so the ids are deterministic if a lost task is recomputed.
    """
    spark = df.sparkSession
    n_buckets = shuffle_partitions(spark) * _BUCKETS_PER_PARTITION
    bucketed_df = df.withColumns(
        {"_bucket": F.pmod(F.xxhash64(*key), F.lit(n_buckets)), **id_counts}
    )
    bucket_totals = sorted(
        bucketed_df.groupBy("_bucket")
        .agg(*(F.sum(name).alias(name) for name in id_counts))
        .collect()
    )
    start_ids = [
        accumulate([total[name] for total in bucket_totals], initial=after + 1)
        for name in id_counts
    ]
    offsets_df = create_literal_df(
        spark,
        zip((total["_bucket"] for total in bucket_totals), *start_ids),
        ", ".join(["_bucket bigint", *(f"_start_{name} bigint" for name in id_counts)]),
    )
    cumulative_window = (
        Window.partitionBy("_bucket")
        .orderBy(*key)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative_df = bucketed_df.withColumns(
        {name: F.sum(name).over(cumulative_window) - F.col(name) for name in id_counts}
    )
    return cumulative_df.join(F.broadcast(offsets_df), "_bucket").select(
        *df.columns,
        *((F.col(f"_start_{name}") + F.col(name)).alias(name) for name in id_counts),
    )
