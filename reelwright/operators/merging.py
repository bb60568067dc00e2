"""Deduplication and upserts for tables with a unique key.

The key is a single column. To distinguish remakes, use a struct of title and year.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.operators.joins import split_by_bloom_filter


def deduplicate(df: DataFrame, key: str) -> DataFrame:
    """Return one row per `key`, assuming rows with equal keys are identical. Unique rows are not shuffled."""
    possible_duplicates, unique_df = split_by_bloom_filter(
        df, df.groupBy(key).count().filter("count > 1"), key
    )
    return unique_df.union(possible_duplicates.distinct())


def _select_one_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], agg_fn: Callable[..., Column]
) -> DataFrame:
    # Use an aggregate rather than a window, so each task reduces a hot key to one row before the shuffle.
    value_columns = [name for name in df.columns if name != key]
    selected_df = df.groupBy(key).agg(
        agg_fn(F.struct(*value_columns), F.struct(*order_by)).alias("chosen")
    )
    return selected_df.select(key, "chosen.*").select(*df.columns)


def first_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the first row for each non-null `key`, ordered by the `order_by` columns."""
    return _select_one_per_key(
        df.filter(F.col(key).isNotNull()), key, order_by, F.min_by
    )


def last_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the last row for each non-null `key`, ordered by the `order_by` columns."""
    return _select_one_per_key(
        df.filter(F.col(key).isNotNull()), key, order_by, F.max_by
    )


def find_new_rows(
    source_df: DataFrame, target_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of `source_df` for each non-null `key` that is missing from `target_df`."""
    return (
        first_per_key(source_df, key, order_by)
        .join(target_df.select(key), key, "left_anti")
        .select(*source_df.columns)
    )


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    key: str,
    update_columns: Sequence[str],
    timestamp_column: str,
) -> DataFrame:
    """Merge `source_df`, which must be unique on `key`, into `target_df` and add an `action` column.

    An existing key takes the source's non-null values in `update_columns` and is marked 'updated'
    if that changes anything, otherwise 'kept'. A new key is 'inserted' with all its fields.
    `timestamp_column` is stored too, so that a later merge never overwrites a row with older data.
    """
    target_df = target_df.unionByName(source_df.limit(0), allowMissingColumns=True)
    source_df = target_df.limit(0).unionByName(source_df, allowMissingColumns=True)
    keyed_df = target_df.filter(F.col(key).isNotNull()).select(
        key, F.struct(*target_df.columns).alias("old")
    )
    joined_df = keyed_df.join(
        source_df.select(key, F.struct(*target_df.columns).alias("new")), key, "full"
    )
    old, new = F.col("old"), F.col("new")

    def merge_column(name: str) -> Column:
        if name in (*update_columns, timestamp_column):
            return F.when(
                new[timestamp_column] < old[timestamp_column], old[name]
            ).otherwise(F.coalesce(new[name], old[name]))
        return F.when(old.isNull(), new[name]).otherwise(old[name])

    is_changed = reduce(
        or_, (~merge_column(name).eqNullSafe(old[name]) for name in update_columns)
    )
    action = (
        F.when(old.isNull(), "inserted").when(is_changed, "updated").otherwise("kept")
    )
    # Null keys bypass the join: they never match, and would cause skew by all landing in one task.
    null_key_df = target_df.filter(F.col(key).isNull()).withColumn(
        "action", F.lit("kept")
    )
    return joined_df.select(
        *(merge_column(name).alias(name) for name in target_df.columns),
        action.alias("action"),
    ).union(null_key_df)
