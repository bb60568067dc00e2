"""Word cloud jobs for the cleaned catalogue's plots and directors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.operators.facets import group_by_selection_set
from reelwright.operators.words import (
    CLOUD_SIZE,
    PHRASE_THRESHOLD,
    WordCounts,
    approx_frequent_terms,
    word_frequencies,
)
from reelwright.plans.dashboard import SELECTION, selected_films
from reelwright.plans.inputs import (
    read_cleaned_films,
    read_films_with_arrays,
    stop_words,
)
from reelwright.sources.tables import read_table

__all__ = [
    "plot_word_frequencies",
    "plot_collocations",
    "plot_word_cloud",
    "plot_word_cloud_by_filter",
    "director_word_cloud",
    "approx_top_plot_terms",
]


def _plot_word_counts(spark: SparkSession, data_dir: str) -> WordCounts:
    return WordCounts(
        read_cleaned_films(spark, data_dir, spread=True),
        "plot_summary",
        stop_words(spark, data_dir),
    )


def plot_word_frequencies(
    spark: SparkSession, data_dir: str, size: int = CLOUD_SIZE
) -> DataFrame:
    """Compute weights for the most frequent plot unigrams, merging case variants and plurals."""
    films = read_cleaned_films(spark, data_dir, spread=True)
    return word_frequencies(films, "plot_summary", stop_words(spark, data_dir), size)


def plot_collocations(
    spark: SparkSession, data_dir: str, threshold: float = PHRASE_THRESHOLD
) -> DataFrame:
    """Find the bigrams that occur in plots significantly more often than expected by chance."""
    return (
        _plot_word_counts(spark, data_dir)
        .phrases(threshold)
        .select(F.col("term").alias("phrase"), "frequency", "score")
    )


def plot_word_cloud(
    spark: SparkSession, data_dir: str, size: int = CLOUD_SIZE
) -> DataFrame:
    """Compute word cloud weights for the most frequent plot words and phrases, ranked together."""
    return _plot_word_counts(spark, data_dir).cloud(size)


def plot_word_cloud_by_filter(
    spark: SparkSession, data_dir: str, size: int = CLOUD_SIZE
) -> DataFrame:
    """Compute word cloud weights for plot words and phrases, per saved selection."""
    selections = read_table(spark, data_dir, "dashboard_filters")
    films, selection_sets = group_by_selection_set(
        read_films_with_arrays(spark, data_dir, spread=True), selections, "movie_id"
    )
    return WordCounts(
        films,
        "plot_summary",
        stop_words(spark, data_dir),
        SELECTION,
        audiences=selection_sets,
    ).cloud(size)


def director_word_cloud(
    spark: SparkSession, data_dir: str, size: int = CLOUD_SIZE
) -> DataFrame:
    """Compute word cloud weights for directors' name tokens and full names, per saved selection."""
    director_counts = (
        selected_films(spark, data_dir).groupBy(*SELECTION, "director").count()
    )
    return WordCounts(
        director_counts,
        "director",
        stop_words(spark, data_dir),
        SELECTION,
        copies="count",
    ).cloud(size)


def approx_top_plot_terms(
    spark: SparkSession, data_dir: str, share: float = 0.0015, error: float = 0.0004
) -> DataFrame:
    """Estimate counts for the plot terms that account for at least `share` of all occurrences.

    `error` bounds the error of each estimate, as a fraction of the total number of occurrences.
    """
    films = read_cleaned_films(spark, data_dir, spread=True)
    return approx_frequent_terms(
        films, "plot_summary", stop_words(spark, data_dir), share, error
    )
