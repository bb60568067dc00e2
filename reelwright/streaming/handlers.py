"""Micro-batch handlers for each stream.

Deduplication keys must be retained indefinitely, so a watermark would change the results and Spark's
state store would grow without bound. The target table holds the state instead. Every write is tagged with
the batch label, so retries are idempotent: they complete any missing writes without duplicating the rest.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.operators.cleaning import REQUIRED_FIELDS, clean
from reelwright.operators.merging import first_per_key, find_new_rows
from reelwright.operators.records import conform_to_schema
from reelwright.operators.search import DEFAULT_SKIP, TOP_N, LexicalIndex
from reelwright.runtime import materialise
from reelwright.sources.listings import extract_records
from reelwright.sources.store import StoredTable
from reelwright.streaming.feeds import BatchHandler
from reelwright.streaming.keys import find_existing_keys


def append_new_keys(
    table: StoredTable,
    batch_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    label: str,
) -> DataFrame:
    """Append the first row for each `key` not already in `table`, and return the rows this batch added."""
    if not table.exists():
        return table.append(first_per_key(batch_df, key, order_by), label)
    return table.append(
        find_new_rows(
            batch_df, find_existing_keys(table, batch_df, key), key, order_by
        ),
        label,
    )


def add_to_totals(
    totals: StoredTable, increments_df: DataFrame, key: str, label: str
) -> None:
    """Idempotently add a batch's integer increments to the running `totals` per `key`."""
    if totals.is_from(label):
        return
    combined_df = (
        increments_df.unionByName(totals.read()) if totals.exists() else increments_df
    )
    totals.replace(
        combined_df.groupBy(key).agg(
            *(F.sum(name).alias(name) for name in combined_df.columns if name != key)
        ),
        label,
    )


def store_records(records: StoredTable) -> BatchHandler:
    """Return a handler that stores typed crawler records, deduplicated by `record_id` across batches."""

    def handle(batch_df: DataFrame, label: str) -> None:
        append_new_keys(
            records,
            conform_to_schema(batch_df, "record_id", "scraped_at"),
            "record_id",
            ["scraped_at"],
            label,
        )

    return handle


def stage_new_titles(staging: StoredTable) -> BatchHandler:
    """Return a handler that appends the first record for each new title to the staging table."""

    def handle(batch_df: DataFrame, label: str) -> None:
        append_new_keys(
            staging,
            conform_to_schema(batch_df, "record_id"),
            "title",
            ["record_id"],
            label,
        )

    return handle


def ingest_listing_pages(staging: StoredTable, catalogue: StoredTable) -> BatchHandler:
    """Return a handler that parses listing pages into cleaned films. `staging` also retains titles that cleaning drops."""

    def handle(batch_df: DataFrame, label: str) -> None:
        records_df = materialise(
            conform_to_schema(extract_records(batch_df), "page_id", "pos")
        )
        catalogue.append(
            clean(
                append_new_keys(staging, records_df, "title", ["page_id", "pos"], label)
            ),
            label,
        )

    return handle


def track_yearly_totals(titles: StoredTable, totals: StoredTable) -> BatchHandler:
    """Return a handler that maintains the title count, rating count and rating sum (in tenths) per year."""

    def handle(batch_df: DataFrame, label: str) -> None:
        ratings_df = conform_to_schema(batch_df, "record_id").select(
            "record_id", "title", "year", "rating"
        )
        new_titles_df = append_new_keys(
            titles, ratings_df, "title", ["record_id"], label
        ).filter(F.col("year").isNotNull())
        increments_df = new_titles_df.select(
            "year",
            F.lit(1).alias("film_count"),
            F.col("rating").isNotNull().cast("int").alias("rated"),
            (F.col("rating") * 10).cast("int").alias("rating_tenths"),
        )
        add_to_totals(totals, increments_df, "year", label)

    return handle


def track_missing_values(
    seen_records: StoredTable, profile: StoredTable
) -> BatchHandler:
    """Return a handler that maintains counts of records and missing required fields per scrape date."""
    missing_conditions = {
        f"missing_{name}": F.coalesce(name, F.lit("")) == "" for name in REQUIRED_FIELDS
    }
    count_conditions = {
        "records": F.lit(True),
        **missing_conditions,
        "incomplete": reduce(or_, missing_conditions.values()),
    }

    def handle(batch_df: DataFrame, label: str) -> None:
        flags_df = batch_df.select(
            "record_id",
            F.col("scraped_at").cast("date").alias("scrape_date"),
            *(
                condition.cast("int").alias(name)
                for name, condition in count_conditions.items()
            ),
        )
        new_records_df = append_new_keys(
            seen_records, flags_df, "record_id", ["scrape_date"], label
        )
        add_to_totals(profile, new_records_df.drop("record_id"), "scrape_date", label)

    return handle


def recommend_for_searches(
    index: LexicalIndex,
    recommendations: StoredTable,
    top_n: int = TOP_N,
    skip: int = DEFAULT_SKIP,
) -> BatchHandler:
    """Return a handler that appends recommendations for searches that have none, reusing `index` across batches."""

    def handle(batch_df: DataFrame, label: str) -> None:
        if recommendations.exists():
            batch_df = batch_df.join(
                find_existing_keys(recommendations, batch_df, "search_id"),
                "search_id",
                "left_anti",
            )
        recommendations.append(index.recommend_all(batch_df, top_n, skip), label)

    return handle
