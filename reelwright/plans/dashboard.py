"""Jobs that compute the dashboard's filters, metrics and charts from the cleaned catalogue.

Jobs described as "per selection" compute results for every saved selection in `dashboard_filters`
in a single scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.lists import contains_any, split_list
from reelwright.operators import charts
from reelwright.operators.cleaning import drop_incomplete
from reelwright.operators.facets import (
    facet_cube,
    facet_totals,
    facet_values,
    join_selections,
)
from reelwright.plans.inputs import read_films_with_arrays
from reelwright.runtime import resolve_output_dir
from reelwright.sources.store import StoredTable
from reelwright.sources.tables import read_table

__all__ = [
    "facet_options",
    "facet_filter_films",
    "star_year_filter",
    "key_metrics",
    "yearly_trend",
    "top_mpaa",
    "duration_by_mpaa",
    "duration_bands",
    "top_directors_by_votes",
    "top_titles_by_votes",
    "top_stars",
    "top_genres",
    "top_genres_by_rating",
    "facet_summary_table",
    "approx_distinct_people",
]

SELECTION = ("filter_id",)


def selected_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the films that match each saved selection."""
    return join_selections(
        read_films_with_arrays(spark, data_dir),
        read_table(spark, data_dir, "dashboard_filters"),
    )


def _facet_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return facet_totals(read_films_with_arrays(spark, data_dir))


def _selection_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved selection's facet totals, plus a null row so that empty selections are still reported."""
    selections = read_table(spark, data_dir, "dashboard_filters")
    matched_totals = join_selections(_facet_totals(spark, data_dir), selections)
    return matched_totals.unionByName(
        selections.select(*SELECTION), allowMissingColumns=True
    )


def facet_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the year, age rating and genre filter options in display order."""
    return facet_values(read_films_with_arrays(spark, data_dir))


def facet_filter_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the matching films per selection."""
    return selected_films(spark, data_dir).select("filter_id", "movie_id", "title")


def star_year_filter(
    spark: SparkSession,
    data_dir: str,
    stars: Sequence[str] = ("Velmira Tandrosk", "Osric Pellunder"),
    years: tuple[int, int] = (2016, 2021),
) -> DataFrame:
    """List the films in the inclusive `years` range that credit any of `stars`."""
    films = drop_incomplete(read_table(spark, data_dir, "movies"))
    matching_films = films.filter(
        F.col("year").between(*years) & contains_any(split_list(F.col("stars")), stars)
    )
    return matching_films.select("movie_id", "title", "year", "stars", "rating")


def key_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven headline metrics per selection.

    The distinct director, genre and star counts cover all films, regardless of the selection.
    """
    metrics = charts.headline_metrics(
        _selection_totals(spark, data_dir), SELECTION, rounded=True
    )
    distinct_counts = (
        charts.count_distinct_names(read_films_with_arrays(spark, data_dir))
        .select(F.struct("*"))
        .scalar()
    )
    return metrics.withColumn("names", distinct_counts).select(
        *metrics.columns, "names.*"
    )


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the films and average their ratings by year, per selection."""
    return charts.films_by_year(_selection_totals(spark, data_dir), SELECTION)


def top_mpaa(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top `k` age ratings by film count, per selection."""
    ranked = charts.top_mpaa_by_count(_selection_totals(spark, data_dir), k, SELECTION)
    return ranked.select("filter_id", "rank", "mpaa", "film_count")


def duration_by_mpaa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all age ratings by mean running time, per selection."""
    return charts.minutes_by_mpaa(_selection_totals(spark, data_dir), SELECTION)


def duration_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the films in each duration bucket (short, middle, long), per selection."""
    return charts.films_by_length_band(_selection_totals(spark, data_dir), SELECTION)


def top_directors_by_votes(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top `k` directors by total votes, per selection."""
    ranked = charts.most_voted_directors(selected_films(spark, data_dir), k, SELECTION)
    return ranked.select("filter_id", "rank", "director", "total_votes")


def top_titles_by_votes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` films by votes, per selection."""
    ranked = charts.most_voted_titles(selected_films(spark, data_dir), k, SELECTION)
    return ranked.select("filter_id", "rank", "title", "votes")


def top_stars(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top `k` stars by number of appearances across the whole catalogue."""
    return charts.top_stars_by_appearances(
        read_films_with_arrays(spark, data_dir), k
    ).select("rank", "star", "appearances")


def top_genres(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top `k` genres by film count across the whole catalogue."""
    return charts.top_genres_by_count(_facet_totals(spark, data_dir), k).select(
        "rank", "genre", "film_count"
    )


def top_genres_by_rating(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` genres by mean rating across the whole catalogue."""
    return charts.best_rated_genres(_facet_totals(spark, data_dir), k).select(
        "rank", "genre", "mean_rating"
    )


def facet_summary_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a pre-aggregated cube over year, age rating and genre for fast lookups."""
    summary_table = StoredTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/facet_summary"
    )
    return summary_table.replace(facet_cube(_facet_totals(spark, data_dir)))


def approx_distinct_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct director and star counts per year and overall, without shuffling the names."""
    return charts.estimate_distinct_people(read_films_with_arrays(spark, data_dir))
