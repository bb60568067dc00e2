"""Aggregations for the dashboard's metrics and charts.

Each function takes either films with `genres` and `stars` as arrays, or their `facet_totals`.
Functions that accept `group_cols` compute one chart per group, so that all saved selections
are handled in a single pass. Null labels are excluded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwright.functions.numbers import desc_by_score
from reelwright.operators.cleaning import UNKNOWN
from reelwright.operators.facets import mean, total
from reelwright.operators.quality import distinct_array_values
from reelwright.operators.ranking import top_k
from reelwright.runtime import create_literal_df

GroupColumns = Sequence[str]

LENGTH_BANDS = ("short", "middle", "long")

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def _aggregate_by_label(
    df: DataFrame, label_col: str, group_cols: GroupColumns, *aggs: Column
) -> DataFrame:
    return (
        df.filter(F.col(label_col).isNotNull())
        .groupBy(*group_cols, label_col)
        .agg(*aggs)
    )


def _aggregate_by_element(
    df: DataFrame, array_col: str, label_col: str, *aggs: Column
) -> DataFrame:
    return _aggregate_by_label(
        df.withColumn(label_col, F.explode_outer(array_col)), label_col, (), *aggs
    )


def headline_metrics(
    totals: DataFrame, group_cols: GroupColumns = (), rounded: bool = False
) -> DataFrame:
    """Return (total_movies, unique_mpaa, mean_minutes, mean_rating).

    With `rounded`, mean_minutes is rounded to two decimals and mean_rating to one, for display.
    """
    return totals.groupBy(*group_cols).agg(
        total("film_count").alias("total_movies"),
        F.count_distinct("mpaa").alias("unique_mpaa"),
        mean("minutes", "decimal(9,2)" if rounded else "double"),
        mean("rating", "decimal(3,1)" if rounded else "double"),
    )


def count_distinct_names(films: DataFrame) -> DataFrame:
    """Return one row of (unique_directors, unique_genres, unique_stars), computed in a single scan."""
    arrays = {
        "directors": F.array("director"),
        "genres": F.col("genres"),
        "stars": F.col("stars"),
    }
    counts = (
        F.count_if(F.col("label") == label).alias(f"unique_{label}") for label in arrays
    )
    return distinct_array_values(films, arrays).agg(*counts)


def estimate_distinct_people(films: DataFrame) -> DataFrame:
    """Return exact film counts and HyperLogLog estimates of distinct directors and stars, per year and for 'All'.

    Only fixed-size sketches are shuffled, and the overall row is the union of the yearly sketches.
    """
    credits = films.select(
        "year", "director", F.posexplode_outer("stars").alias("pos", "star")
    )

    def build_sketch(name: str) -> Column:
        # HLL sketches ignore empty strings, so hash the values first.
        return F.hll_sketch_agg(
            F.when(F.col(name).isNotNull(), F.xxhash64(name)), _SKETCH_BITS
        ).alias(name)

    yearly = credits.groupBy("year").agg(
        F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("film_count"),
        build_sketch("director"),
        build_sketch("star"),
    )
    # An all-null row doesn't affect the aggregates, but ensures an empty catalogue still gets an 'All' row.
    yearly = yearly.unionByName(
        create_literal_df(films.sparkSession, [(None,)], "year int"),
        allowMissingColumns=True,
    )
    return _aggregate_by_label(
        yearly.withColumn(
            "period", F.explode(F.array(F.col("year").cast("string"), F.lit("All")))
        ),
        "period",
        (),
        total("film_count"),
        F.hll_sketch_estimate(F.hll_union_agg("director")).alias("directors"),
        F.hll_sketch_estimate(F.hll_union_agg("star")).alias("stars"),
    )


def films_by_year(totals: DataFrame, group_cols: GroupColumns = ()) -> DataFrame:
    """Return (year, film_count, mean_rating) for each year."""
    return _aggregate_by_label(
        totals, "year", group_cols, total("film_count"), mean("rating")
    )


def top_mpaa_by_count(
    totals: DataFrame, k: int = 5, group_cols: GroupColumns = ()
) -> DataFrame:
    """Return (mpaa, film_count, rank) for the top `k` MPAA ratings by film count."""
    return top_k(
        _aggregate_by_label(totals, "mpaa", group_cols, total("film_count")),
        k,
        [F.desc("film_count"), "mpaa"],
        group_cols,
    )


def minutes_by_mpaa(totals: DataFrame, group_cols: GroupColumns = ()) -> DataFrame:
    """Return (mpaa, mean_minutes, rank) for every MPAA rating, ranked by descending mean duration."""
    window = Window.partitionBy(*group_cols).orderBy(
        desc_by_score(F.col("mean_minutes")), "mpaa"
    )
    return _aggregate_by_label(totals, "mpaa", group_cols, mean("minutes")).withColumn(
        "rank", F.row_number().over(window)
    )


def films_by_length_band(totals: DataFrame, group_cols: GroupColumns = ()) -> DataFrame:
    """Return (band, film_count) for the 'short', 'middle' and 'long' duration buckets, including zero counts."""
    return (
        totals.groupBy(*group_cols)
        .agg(*map(total, LENGTH_BANDS))
        .unpivot(list(group_cols), None, "band", "film_count")
    )


def most_voted_directors(
    films: DataFrame, k: int = 10, group_cols: GroupColumns = ()
) -> DataFrame:
    """Return (director, total_votes, rank) for the top `k` directors by total votes."""
    director_votes = _aggregate_by_label(
        films, "director", group_cols, total("votes").alias("total_votes")
    )
    return top_k(director_votes, k, [F.desc("total_votes"), "director"], group_cols)


def most_voted_titles(
    films: DataFrame, k: int = 10, group_cols: GroupColumns = ()
) -> DataFrame:
    """Return (title, votes, rank) for the top `k` films by votes."""
    title_votes = films.filter(F.col("title").isNotNull()).select(
        *group_cols, "title", "votes"
    )
    return top_k(title_votes, k, [F.desc_nulls_last("votes"), "title"], group_cols)


def top_stars_by_appearances(films: DataFrame, k: int = 5) -> DataFrame:
    """Return (star, appearances, rank) for the top `k` stars by appearances, excluding 'Unknown'."""
    counts = _aggregate_by_element(
        films, "stars", "star", F.count("*").alias("appearances")
    ).filter(F.col("star") != UNKNOWN)
    return top_k(counts, k, [F.desc("appearances"), "star"])


def top_genres_by_count(totals: DataFrame, k: int = 5) -> DataFrame:
    """Return (genre, film_count, rank) for the top `k` genres by film count."""
    return top_k(
        _aggregate_by_element(totals, "genres", "genre", total("film_count")),
        k,
        [F.desc("film_count"), "genre"],
    )


def best_rated_genres(totals: DataFrame, k: int = 10) -> DataFrame:
    """Return (genre, mean_rating, rank) for the top `k` genres by mean rating, with no minimum film count."""
    mean_ratings = _aggregate_by_element(totals, "genres", "genre", mean("rating"))
    return top_k(mean_ratings, k, [desc_by_score(F.col("mean_rating")), "genre"])


def histogram(
    df: DataFrame,
    value: Column,
    start: float,
    width: float,
    bins: int,
    overflow: bool = False,
) -> DataFrame:
    """Return (bin, lower_edge, upper_edge, film_count) for `bins` equal-width bins from `start`, including empty ones.

    The last bin includes its upper edge. With `overflow`, an extra open-ended bin counts values above
    that edge; otherwise they are excluded. Nulls, NaN and values below `start` are always excluded.
    """
    end = start + width * bins
    bin_expr = F.when(value == end, bins).otherwise(
        F.width_bucket(value, F.lit(start), F.lit(end), bins)
    )
    last_bin = bins + overflow
    binned = df.filter(~F.isnan(value)).select(
        bin_expr.alias("bin"), F.lit(1).alias("seen")
    )
    all_bins = df.sparkSession.range(1, last_bin + 1, numPartitions=1).select(
        "id", F.lit(0)
    )
    counts = (
        binned.union(all_bins)
        .groupBy(F.col("bin").cast("int").alias("bin"))
        .agg(F.sum("seen").alias("film_count"))
    )
    bin_number = F.col("bin")
    return counts.filter(bin_number.between(1, last_bin)).select(
        "bin",
        (start + width * (bin_number - 1)).alias("lower_edge"),
        F.when(bin_number <= bins, start + width * bin_number).alias("upper_edge"),
        "film_count",
    )
