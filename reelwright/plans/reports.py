"""Reports over the normalised catalogue. Bridge rows are deduplicated, and orphaned ones are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.lists import concat_distinct_names
from reelwright.functions.numbers import nan_to_null, parse_stored_minutes
from reelwright.operators.centrality import ITERATIONS, CostarGraph
from reelwright.operators.charts import histogram
from reelwright.operators.cleaning import UNKNOWN
from reelwright.operators.joins import lookup_join
from reelwright.operators.modelling import GENRES, STARS, Dimension
from reelwright.operators.ranking import with_global_row_number
from reelwright.plans.inputs import read_links_with_names
from reelwright.sources.tables import read_table

__all__ = [
    "rating_histogram",
    "duration_histogram",
    "genre_report",
    "star_popularity",
    "star_centrality",
]


def _read_film_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "films").select(
        "films_id",
        "votes",
        nan_to_null(F.col("rating")).alias("rating"),
        parse_stored_minutes(F.col("minutes")).alias("minutes"),
    )


def _join_distinct_links(
    spark: SparkSession, data_dir: str, dimension: Dimension, films: DataFrame
) -> DataFrame:
    """Join `films` to the deduplicated bridge table, returning one row per film and genre or star id."""
    bridge = (
        read_table(spark, data_dir, dimension.bridge)
        .select("films_id", dimension.key)
        .distinct()
    )
    return lookup_join(bridge, films, "films_id", dimension.key)


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count films by rating in 0.5-point bins from 1 to 10."""
    return histogram(
        read_table(spark, data_dir, "films"),
        F.col("rating"),
        start=1.0,
        width=0.5,
        bins=18,
    )


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count films by duration in 15-minute bins up to four hours, plus an overflow bin."""
    return histogram(
        _read_film_metrics(spark, data_dir),
        F.col("minutes"),
        start=0,
        width=15,
        bins=16,
        overflow=True,
    )


def genre_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the film count, mean rating, mean duration and total votes per genre."""
    genre_metrics = (
        _join_distinct_links(
            spark, data_dir, GENRES, _read_film_metrics(spark, data_dir)
        )
        .groupBy("genre_id")
        .agg(
            F.count("*").alias("film_count"),
            F.avg("rating").alias("mean_rating"),
            F.avg("minutes").alias("mean_minutes"),
            F.sum("votes").alias("total_votes"),
        )
    )
    genres = read_table(spark, data_dir, "genre_names")
    return genres.join(genre_metrics, "genre_id", "left").fillna(
        0, ["film_count", "total_votes"]
    )


def star_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each known star's film count, total votes, mean rating and genres, ranked by film count, then votes."""
    genres = (
        read_links_with_names(spark, data_dir, GENRES)
        .groupBy("films_id")
        .agg(F.collect_set("genre").alias("genres"))
    )
    films = _read_film_metrics(spark, data_dir).join(genres, "films_id", "left")
    credits = _join_distinct_links(spark, data_dir, STARS, films).select(
        "star_id", "votes", "rating", F.posexplode_outer("genres").alias("pos", "genre")
    )
    # Each credit explodes to one row per genre. Take film metrics from the first only, to avoid double counting.
    is_first_genre = F.coalesce("pos", F.lit(0)) == 0
    star_metrics = credits.groupBy("star_id").agg(
        F.count_if(is_first_genre).alias("film_count"),
        F.coalesce(F.sum(F.when(is_first_genre, F.col("votes"))), F.lit(0)).alias(
            "total_votes"
        ),
        F.avg(F.when(is_first_genre, F.col("rating"))).alias("mean_rating"),
        concat_distinct_names(F.col("genre")).alias("genres"),
    )
    stars = (
        read_table(spark, data_dir, "star_names")
        .filter(F.col("star") != UNKNOWN)
        .join(star_metrics, "star_id")
    )
    return with_global_row_number(
        stars, "rank", [F.desc("film_count"), F.desc("total_votes"), "star_id"]
    )


def star_centrality(
    spark: SparkSession, data_dir: str, iterations: int = ITERATIONS
) -> DataFrame:
    """Compute each star's PageRank in the co-star graph, where an edge connects stars who share a film."""
    stars = read_table(spark, data_dir, "star_names").filter(
        ~F.col("star").isin("", UNKNOWN)
    )
    film_stars = _join_distinct_links(
        spark, data_dir, STARS, read_table(spark, data_dir, "films").select("films_id")
    )
    credits = lookup_join(film_stars, stars, "star_id", "films_id", "left_semi")
    return stars.join(CostarGraph(credits).page_rank(iterations), "star_id")
