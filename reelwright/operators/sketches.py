"""Approximate the most frequent values (heavy hitters) of a column without shuffling the raw values."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MERGE_PARTITIONS = 256


def approx_frequent_values(
    df: DataFrame, value: Column, min_support: float, error: float
) -> DataFrame:
    """Return (value, estimate, total) for values whose estimated count is at least `min_support` * `total` rows.

    Each task builds a frequent-items sketch, and the sketches are merged in two stages. A sketch
    tracking m items has an error of at most 3.5 / m of the total, so m is derived from `error`.
    """
    max_tracked = math.ceil(3.5 / error)
    max_reported = math.ceil(1 / (min_support - error))
    merged = (
        df.select(
            value.alias("value"),
            (F.spark_partition_id() % _MERGE_PARTITIONS).alias("merger"),
        )
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {max_tracked}) AS sketch"),
            F.count("*").alias("rows"),
        )
        # Group by a constant so empty input yields no rows; Spark can't combine an empty set of sketches.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
            F.sum("rows").alias("total"),
        )
    )
    estimates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {max_reported}))", "total"
    )
    return estimates.toDF("value", "estimate", "total").filter(
        F.col("estimate") >= min_support * F.col("total")
    )
