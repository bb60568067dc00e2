"""Jobs that normalise the cleaned catalogue into fact, dimension and bridge tables, and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.lists import multi_hot_encode
from reelwright.operators import modelling
from reelwright.operators.cleaning import clean, ensure_column, fill_missing
from reelwright.operators.merging import first_per_key
from reelwright.operators.modelling import (
    GENRES,
    LIST_DIMENSIONS,
    SCALAR_DIMENSIONS,
    STARS,
    Dimension,
)
from reelwright.operators.ranking import top_k
from reelwright.operators.records import conform_to_schema
from reelwright.plans.inputs import read_cleaned_films, read_denormalised_films
from reelwright.runtime import resolve_output_dir, run_concurrently
from reelwright.sources.store import Edition, StoredSet, StoredTable
from reelwright.sources.tables import read_table

__all__ = [
    "build_film_model",
    "append_to_film_model",
    "scalar_dimensions",
    "list_dimensions",
    "film_fact_table",
    "genre_bridge",
    "star_bridge",
    "extend_star_dimension",
    "star_dimension_ignore_case",
    "genre_flags",
    "denormalise_films",
    "film_preview",
]

FILM_KEY = ("movie_id",)


def build_film_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the seven normalised tables, replacing any existing ones, and return their key integrity checks."""
    target = StoredSet(spark, f"{resolve_output_dir(spark, out_dir)}/model")
    return modelling.write_model(
        read_cleaned_films(spark, data_dir), FILM_KEY, target
    ).read("integrity")


def append_to_film_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append newly scraped titles to a stored copy of the normalised catalogue, preserving existing ids.

    Returns every film with its genres and stars. `record_id` is set only for scraped films.
    """
    model_dir = f"{resolve_output_dir(spark, out_dir)}/extended_model"
    source_names = {"films": "films"} | {
        dim.table: f"{dim.member}_names" for dim in LIST_DIMENSIONS
    }
    source_names |= {dim.bridge: dim.bridge for dim in LIST_DIMENSIONS}
    tables = {
        name: StoredTable(spark, f"{model_dir}/{source}")
        for name, source in source_names.items()
    }
    run_concurrently(
        spark,
        lambda name: tables[name].create_if_absent(
            read_table(spark, data_dir, source_names[name])
        ),
        tables,
    )

    deduplicated = first_per_key(
        read_table(spark, data_dir, "scraped_records"), "title", ["record_id"]
    )
    scraped_films = clean(conform_to_schema(deduplicated, "record_id")).withColumn(
        "minutes", F.col("minutes_text")
    )
    modelling.append_new_films(
        scraped_films, "record_id", tables, StoredSet(spark, f"{model_dir}/loads")
    )

    films = ensure_column(
        tables["films"].read(), "record_id", F.lit(None).cast("bigint")
    )
    for dim in LIST_DIMENSIONS:
        films = modelling.with_dimension_names(
            films, dim, tables[dim.bridge].read(), tables[dim.table].read()
        )
    old_id = F.when(F.col("record_id").isNull(), F.col("films_id")).alias(
        "old_films_id"
    )
    return films.select(
        old_id,
        "record_id",
        "films_id",
        *modelling.FACT_FIELDS,
        GENRES.table,
        STARS.table,
    )


def scalar_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to the distinct MPAA ratings and directors, starting at 1 in each dimension."""
    return modelling.assign_member_ids(
        read_cleaned_films(spark, data_dir), SCALAR_DIMENSIONS
    )


def list_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to the distinct genres and stars, starting at 1 in each dimension."""
    return modelling.assign_member_ids(
        read_cleaned_films(spark, data_dir), LIST_DIMENSIONS
    )


def film_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the film fact table with a surrogate key, plus the MPAA rating and director foreign keys and names."""
    films = read_cleaned_films(spark, data_dir)
    projected_films = modelling.outline(films, FILM_KEY, SCALAR_DIMENSIONS)
    dimensions = modelling.write_dimensions(
        projected_films, SCALAR_DIMENSIONS, Edition(spark, resolve_output_dir(spark))
    )
    fact = modelling.with_keys(
        films, modelling.assign_film_ids(projected_films), dimensions
    )
    return fact.select(
        "movie_id",
        "films_id",
        "mpaa_id",
        "director_id",
        "mpaa",
        "director",
        *modelling.FACT_FIELDS,
    )


def _build_bridge_table(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    projected_films = modelling.outline(
        read_cleaned_films(spark, data_dir), [*FILM_KEY, "title"], [dimension]
    )
    members = modelling.write_dimensions(
        projected_films, [dimension], Edition(spark, resolve_output_dir(spark))
    )[dimension.table]
    bridge = modelling.build_bridge_rows(
        modelling.assign_film_ids(projected_films, [dimension]), dimension, members
    )
    return bridge.select(
        dimension.bridge_key,
        "films_id",
        dimension.key,
        "film_key.title",
        dimension.member,
    )


def genre_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the film-genre bridge table, one row per list entry, including the title and genre name."""
    return _build_bridge_table(spark, data_dir, GENRES)


def star_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the film-star bridge table, one row per list entry, including the title and star name."""
    return _build_bridge_table(spark, data_dir, STARS)


def extend_star_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append newly scraped stars to a stored copy of the dimension, keeping existing foreign keys valid."""
    dimension = StoredTable(spark, f"{resolve_output_dir(spark, out_dir)}/star_names")
    dimension.create_if_absent(
        read_table(spark, data_dir, "star_names").withColumn(
            "old_star_id", F.col("star_id")
        )
    )
    scraped_records = fill_missing(read_table(spark, data_dir, "scraped_records"))
    dimension.append(
        modelling.find_new_members(dimension.read(), scraped_records, STARS)
    )
    return dimension.read().select("star", "old_star_id", "star_id")


def star_dimension_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star dimension with case-insensitive deduplication, keeping each star's most frequent spelling."""
    return modelling.group_members_ignoring_case(
        read_cleaned_films(spark, data_dir), STARS
    )


def genre_flags(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Multi-hot encode each film's genres. Flag n corresponds to genre_id n in the stored `genres` table."""
    films = read_cleaned_films(spark, data_dir)
    genres = modelling.write_dimensions(
        films, [GENRES], Edition(spark, resolve_output_dir(spark, out_dir))
    )[GENRES.table]
    # Safe to collect into one array: every output row holds an array of the same length anyway.
    genre_names = genres.agg(F.sort_array(F.collect_list(GENRES.member))).scalar()
    # Exploding a one-element array stops Spark from re-evaluating the split for every flag.
    film_genres = films.select(
        "movie_id",
        genre_names.alias("names"),
        F.explode(F.array(GENRES.entries())).alias("entries"),
    )
    return film_genres.select(
        "movie_id", multi_hot_encode(F.col("entries"), F.col("names")).alias("flags")
    )


def denormalise_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalise the catalogue to one row per film, with its genres and stars concatenated into strings."""
    return read_denormalised_films(spark, data_dir).select(
        "films_id", "title", "genres", "stars", "plot_summary"
    )


def film_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first `rows` films of the normalised catalogue, ordered by id."""
    preview = top_k(read_table(spark, data_dir, "films"), rows, ["films_id"])
    return preview.select(
        F.col("rank").alias("pos"), "films_id", "title", "plot_summary"
    )
