"""Data profiling, and checks for the key constraints that a database would enforce on write."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.operators.joins import lookup_join

AUDITED_FIELDS = ("title", "director", "stars", "genres", "plot_summary")


def count_nulls(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return a single row with a `<column>_nulls` count for each of `columns`."""
    return rows.agg(
        *(F.count_if(F.col(name).isNull()).alias(f"{name}_nulls") for name in columns)
    )


def distinct_array_values(
    rows: DataFrame, arrays: Mapping[str, Column], with_counts: bool = False
) -> DataFrame:
    """Return (label, value) for the distinct non-null elements of each labelled string array, in one scan.

    If `with_counts`, add a `mentions` column with the number of occurrences of each value.
    """
    arrays_by_label = F.map_from_arrays(F.lit(list(arrays)), F.array(*arrays.values()))
    values = (
        rows.select(F.explode(arrays_by_label).alias("label", "entries"))
        .select("label", F.explode_outer("entries").alias("value"))
        .filter(F.col("value").isNotNull())
    )
    return (
        values.groupBy("label", "value").agg(F.count("*").alias("mentions"))
        if with_counts
        else values.distinct()
    )


def padded_rows(
    rows: DataFrame, columns: Sequence[str] = AUDITED_FIELDS, trailing: bool = True
) -> DataFrame:
    """Return the rows in which any of `columns` has a leading space or, if `trailing`, a trailing space."""
    conditions = [F.col(name).startswith(" ") for name in columns]
    if trailing:
        conditions += [F.col(name).endswith(" ") for name in columns]
    return rows.filter(reduce(or_, conditions))


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return (key_name, key_value, row_count) for each duplicated value in any of the `keys` columns.

    All keys are checked in one scan. Nulls count as one value.
    """
    string_keys = rows.select(*(F.col(key).cast("string") for key in keys))
    return (
        string_keys.unpivot([], list(keys), "key_name", "key_value")
        .groupBy("key_name", "key_value")
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def find_spelling_collisions(rows: DataFrame, column: str) -> DataFrame:
    """Return groups of `column` values that differ only in case or trailing spaces, with their most common spelling."""
    spelling_counts = rows.filter(F.col(column).isNotNull()).groupBy(column).count()
    groups = spelling_counts.groupBy(
        F.lower(F.rtrim(column)).alias(f"{column}_key")
    ).agg(
        F.min_by(column, F.struct(-F.col("count"), column)).alias(column),
        F.count("*").alias("spellings"),
        F.sum("count").alias("row_count"),
    )
    return groups.filter(F.col("spellings") > 1)


def find_orphans(
    child_df: DataFrame, child_id: str, parent_df: DataFrame, key: str
) -> DataFrame:
    """Return (`child_id`, `key`) for the rows of `child_df` whose non-null foreign `key` is missing from `parent_df`."""
    keyed_df = child_df.filter(F.col(key).isNotNull())
    return lookup_join(
        keyed_df, parent_df.select(key), key, child_id, "left_anti"
    ).select(child_id, key)
