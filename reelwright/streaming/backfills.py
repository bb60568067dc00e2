"""Backfill jobs that replay a stored input table as a stream.

They use the same handlers and write the same tables as a `FileStreamSource` on a live directory.
Rerunning a job with the same `out_dir` is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.operators.search import LexicalIndex
from reelwright.plans.ingest import open_staging
from reelwright.plans.lexical import stored_index
from reelwright.runtime import resolve_output_dir
from reelwright.schemas import FILM_FIELDS
from reelwright.sources.store import StoredTable
from reelwright.sources.tables import read_table
from reelwright.streaming import handlers
from reelwright.streaming.feeds import FileStreamSource, BatchHandler

__all__ = [
    "stream_ingest_records",
    "stream_new_titles",
    "stream_pages_to_catalogue",
    "stream_yearly_trend",
    "stream_daily_missing_values",
    "stream_recommendations",
]

ARRIVAL_ORDER = {
    "scraped_records": "record_id",
    "listing_pages": "page_id",
    "searches": "search_id",
}


def _backfill(
    data_dir: str, source: str, handler: BatchHandler, target: StoredTable
) -> DataFrame:
    """Replay the input table `source` through `handler` and return the resulting snapshot of `target`."""
    source_df = read_table(
        target.spark, data_dir, source, spread=source == "listing_pages"
    )
    stream = FileStreamSource(
        target.spark,
        source,
        inbox=f"{target.path}_feed/inbox",
        checkpoint=f"{target.path}_feed/checkpoint",
    )
    stream.replay(source_df, ARRIVAL_ORDER[source], handler)
    return target.read()


def stream_ingest_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest crawler records into a typed table, exactly once across restarts."""
    records = StoredTable(spark, f"{resolve_output_dir(spark, out_dir)}/records")
    return _backfill(
        data_dir, "scraped_records", handlers.store_records(records), records
    )


def stream_new_titles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream records into the staging table, deduplicating by title, and return the inserted rows."""
    staging = open_staging(spark, data_dir, resolve_output_dir(spark, out_dir))
    staged_df = _backfill(
        data_dir, "scraped_records", handlers.stage_new_titles(staging), staging
    )
    return staged_df.filter(F.col("record_id").isNotNull()).select(
        "record_id", *FILM_FIELDS
    )


def stream_pages_to_catalogue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream listing pages into a cleaned catalogue, keeping each title's record from the first page it appears on."""
    out_dir = resolve_output_dir(spark, out_dir)
    staging = StoredTable(spark, f"{out_dir}/page_titles")
    catalogue = StoredTable(spark, f"{out_dir}/catalogue")
    films_df = _backfill(
        data_dir,
        "listing_pages",
        handlers.ingest_listing_pages(staging, catalogue),
        catalogue,
    )
    return films_df.select(
        "title",
        "page_id",
        "year",
        "mpaa",
        "genres",
        "director",
        "stars",
        "plot_summary",
        "votes",
        "minutes",
    )


def stream_yearly_trend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate film count and mean rating per year from crawler records, counting each title once."""
    out_dir = resolve_output_dir(spark, out_dir)
    titles = StoredTable(spark, f"{out_dir}/counted_titles")
    totals = StoredTable(spark, f"{out_dir}/yearly_totals")
    totals_df = _backfill(
        data_dir,
        "scraped_records",
        handlers.track_yearly_totals(titles, totals),
        totals,
    )
    return totals_df.select(
        "year",
        "film_count",
        F.try_divide("rating_tenths", F.col("rated") * 10).alias("mean_rating"),
    )


def stream_daily_missing_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile missing values per day during a crawl, so a broken selector shows up as a spike."""
    out_dir = resolve_output_dir(spark, out_dir)
    seen = StoredTable(spark, f"{out_dir}/profiled_records")
    profile = StoredTable(spark, f"{out_dir}/daily_profile")
    return _backfill(
        data_dir,
        "scraped_records",
        handlers.track_missing_values(seen, profile),
        profile,
    )


def stream_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recommend films for incoming searches using the stored lexical index, building it first if it is missing."""
    out_dir = resolve_output_dir(spark, out_dir)
    index = LexicalIndex.load(stored_index(spark, data_dir, out_dir))
    results = StoredTable(spark, f"{out_dir}/answers")
    results_df = _backfill(
        data_dir, "searches", handlers.recommend_for_searches(index, results), results
    )
    return results_df.withColumnRenamed("id", "movie_id")
