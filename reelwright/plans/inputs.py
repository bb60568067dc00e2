"""Shared readers for the input tables used by multiple jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.operators.cleaning import clean, parse_list_columns
from reelwright.operators.encoders import WordVectorEncoder
from reelwright.operators.joins import lookup_join
from reelwright.operators.modelling import (
    LIST_DIMENSIONS,
    Dimension,
    with_dimension_names,
)
from reelwright.runtime import broadcast_if_small
from reelwright.sources import files
from reelwright.sources.tables import read_table
from reelwright.sources.workbooks import scan_workbooks


def read_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the .xlsx files in the `workbooks` directory if it exists, otherwise the `workbooks` table."""
    if files.glob_paths(spark, f"{data_dir}/workbooks"):
        return scan_workbooks(spark, f"{data_dir}/workbooks")
    return read_table(spark, data_dir, "workbooks", spread=True)


def read_cleaned_films(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Read and clean the `movies` staging table."""
    return clean(read_table(spark, data_dir, "movies", spread))


def read_films_with_arrays(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Read the cleaned films with `genres` and `stars` parsed into arrays."""
    return parse_list_columns(read_cleaned_films(spark, data_dir, spread))


def read_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    """Read the genre or star dimension table of the normalised catalogue."""
    return read_table(spark, data_dir, f"{dimension.member}_names")


def read_links_with_names(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    """Join the genre or star bridge table to its dimension to add names, dropping unmatched rows."""
    bridge = read_table(spark, data_dir, dimension.bridge)
    return lookup_join(
        bridge,
        read_dimension(spark, data_dir, dimension),
        dimension.key,
        dimension.bridge_key,
    )


def read_denormalised_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the normalised catalogue's films with their genre and star names concatenated into strings."""
    films = read_table(spark, data_dir, "films")
    for dimension in LIST_DIMENSIONS:
        bridge = read_table(spark, data_dir, dimension.bridge)
        films = with_dimension_names(
            films, dimension, bridge, read_dimension(spark, data_dir, dimension)
        )
    return films


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lexicon's stop words as a single `word` column, with a broadcast hint if small enough."""
    return broadcast_if_small(
        read_table(spark, data_dir, "lexicon").filter("is_stop").select("word")
    )


def load_lexicon_encoder(
    spark: SparkSession, data_dir: str, deferred: bool = False
) -> WordVectorEncoder:
    """Load the default text encoder, which averages the lexicon's word vectors, excluding stop words."""
    return WordVectorEncoder(
        read_table(spark, data_dir, "lexicon").filter("NOT is_stop"), deferred=deferred
    )


def read_cleaned_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, plot_summary) of the cleaned films."""
    return read_cleaned_films(spark, data_dir, spread=True).select(
        F.col("movie_id").alias("id"), "plot_summary"
    )
