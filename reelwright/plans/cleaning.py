"""Profiling, data quality and cleaning jobs for the catalogue."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.numbers import duration_minutes
from reelwright.operators.cleaning import ensure_column, count_rows_per_rule
from reelwright.operators.quality import (
    count_nulls,
    find_duplicate_keys,
    find_orphans,
    padded_rows,
    find_spelling_collisions,
)
from reelwright.plans.inputs import read_cleaned_films
from reelwright.runtime import resolve_output_dir
from reelwright.schemas import FILM_FIELDS
from reelwright.sources.store import StoredTable
from reelwright.sources.tables import read_table

__all__ = [
    "null_profile",
    "whitespace_audit",
    "duplicate_key_report",
    "title_collisions_ignore_case",
    "orphan_report",
    "add_minutes_column",
    "cleaning_impact",
    "clean_movies",
]

UNIQUE_KEYS = {
    "scraped_records": ("record_id", "title"),
    "movies": ("title",),
    "films": ("films_id", "title"),
    "star_names": ("star",),
    "genre_names": ("genre",),
}

# (bridge table, foreign key, parent table)
FOREIGN_KEYS = (
    ("films_genres", "films_id", "films"),
    ("films_genres", "genre_id", "genre_names"),
    ("films_stars", "films_id", "films"),
    ("films_stars", "star_id", "star_names"),
)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each of the staging table's ten fields."""
    return count_nulls(read_table(spark, data_dir, "movies"), FILM_FIELDS)


def whitespace_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staging rows with leading or trailing spaces in a text field."""
    return padded_rows(read_table(spark, data_dir, "movies"))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate values in primary and unique keys, since Parquet doesn't enforce these constraints."""

    def check_unique_keys(table: str) -> DataFrame:
        duplicates = find_duplicate_keys(
            read_table(spark, data_dir, table), UNIQUE_KEYS[table]
        )
        return duplicates.withColumn(
            "key_name", F.concat(F.lit(f"{table}."), "key_name")
        )

    return reduce(DataFrame.union, map(check_unique_keys, UNIQUE_KEYS))


def title_collisions_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged and crawled titles that are distinct in Spark but collide in a case-insensitive database."""
    title_dfs = (
        read_table(spark, data_dir, table).select("title")
        for table in ("movies", "scraped_records")
    )
    return find_spelling_collisions(reduce(DataFrame.union, title_dfs), "title")


def orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bridge table rows that reference a missing film, genre or star."""

    def check_foreign_key(bridge: str, key: str, parent: str) -> DataFrame:
        orphans = find_orphans(
            read_table(spark, data_dir, bridge),
            f"{bridge}_id",
            read_table(spark, data_dir, parent),
            key,
        )
        return orphans.select(F.lit(f"{bridge}.{key}"), "*").toDF(
            "foreign_key", "link_id", "missing_id"
        )

    return reduce(
        DataFrame.union,
        (check_foreign_key(*foreign_key) for foreign_key in FOREIGN_KEYS),
    )


def add_minutes_column(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add strictly and leniently parsed minutes columns to a stored copy of the staging table.

    The job is idempotent: existing columns are left unchanged, so a rerun writes nothing.
    """
    target = StoredTable(spark, f"{resolve_output_dir(spark, out_dir)}/timed_movies")
    movies = target.read() if target.exists() else read_table(spark, data_dir, "movies")
    with_minutes = movies
    for name, lenient in (("minutes", False), ("minutes_lenient", True)):
        with_minutes = ensure_column(
            with_minutes, name, duration_minutes(F.col("duration"), lenient)
        )
    if with_minutes.columns != movies.columns:
        target.replace(with_minutes)
    return target.read().select("movie_id", "duration", "minutes", "minutes_lenient")


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the films that each cleaning rule would drop or change, as a dry run of the cleaning job."""
    return count_rows_per_rule(read_table(spark, data_dir, "movies"))


def clean_movies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the cleaned catalogue.

    Cleaning derives minutes, fills missing values, standardises unrated labels and drops incomplete rows.
    """
    return StoredTable(spark, f"{resolve_output_dir(spark, out_dir)}/cleaned").replace(
        read_cleaned_films(spark, data_dir)
    )
