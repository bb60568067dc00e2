"""Shared DataFrame helpers, designed to minimize shuffling of text and avoid data skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwright.operators.joins import fits_broadcast, split_by_bloom_filter


def integer_divide(value: Column | str, divisor: Column | int) -> Column:
    """Divide integers without the precision loss of a conversion to double."""
    return F.call_function("div", value, F.lit(divisor))


def _prepare_join_sides(
    docs: DataFrame, lookup: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return (candidate docs, docs that cannot match, right side) for a join with the materialized `lookup`.

    A small lookup table is broadcast. Otherwise only documents that pass a Bloom filter of its ids are shuffled.
    """
    if fits_broadcast(lookup):
        return docs, docs.limit(0), F.broadcast(lookup)
    return *split_by_bloom_filter(docs, lookup, "doc_id"), lookup


def join_texts(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join the `text` column of `docs` onto the materialized `df` by `doc_id`."""
    candidates, _, df = _prepare_join_sides(docs.select("doc_id", "text"), df)
    return candidates.join(df, "doc_id")


def join_annotations(docs: DataFrame, doc_annotations: DataFrame) -> DataFrame:
    """Left-join the materialized `doc_annotations` onto `docs` by `doc_id`. Unmatched documents get nulls."""
    candidates, unmatched, doc_annotations = _prepare_join_sides(docs, doc_annotations)
    return candidates.join(doc_annotations, "doc_id", "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def exclude_doc_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is not in the materialized `ids`, using a null-safe anti join."""
    candidates, unmatched, ids = _prepare_join_sides(docs, ids.select("doc_id"))
    excluded_ids = ids.toDF("listed_id")
    return unmatched.union(
        candidates.join(
            excluded_ids,
            F.col("doc_id").eqNullSafe(excluded_ids["listed_id"]),
            "left_anti",
        )
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id` and keep one row per id, choosing the lexicographically greatest text."""
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    duplicate_ids = valid_docs.groupBy("doc_id").count().filter(F.col("count") > 1)
    if duplicate_ids.isEmpty():
        return valid_docs
    candidates, unique_docs = split_by_bloom_filter(valid_docs, duplicate_ids, "doc_id")
    row_structs = candidates.select(F.struct("*").alias("row"))
    max_row = F.max_by("row", F.struct("row.text", F.to_json("row")))
    return unique_docs.union(
        row_structs.groupBy("row.doc_id").agg(max_row.alias("row")).select("row.*")
    )


def with_exclusive_prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order_cols: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a column for each entry of `values`, holding its sum over the preceding rows in the `group_cols` group.

    Rows are ordered by `bucket`, which must not be null, and then by `order_cols`. Sums are computed per
    bucket and offset by the totals of the preceding buckets, so a group doesn't have to fit in one task.
    """
    df = df.withColumn("_section", bucket)
    bucket_cols = [*group_cols, "_section"]

    def sum_preceding(value: Column | str, window: Window) -> Column:
        return F.coalesce(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )

    group_window = Window.partitionBy(*group_cols).orderBy("_section")
    bucket_window = Window.partitionBy(*bucket_cols).orderBy(*order_cols)
    bucket_totals = df.groupBy(*bucket_cols).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    bucket_offsets = bucket_totals.select(
        *bucket_cols,
        F.struct(
            *(sum_preceding(name, group_window).alias(name) for name in values)
        ).alias("_carried"),
    )
    prefix_sums = {
        name: sum_preceding(value, bucket_window) + F.col("_carried")[name]
        for name, value in values.items()
    }
    return (
        df.join(bucket_offsets, bucket_cols)
        .withColumns(prefix_sums)
        .drop("_section", "_carried")
    )
