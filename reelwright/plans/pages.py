"""Jobs that compute the three dashboard pages from the exported workbooks, which are parsed only once."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.operators import charts
from reelwright.operators.facets import Selection, facet_totals
from reelwright.operators.search import DEFAULT_SKIP, TOP_N, LexicalIndex, full_text
from reelwright.operators.words import WordCounts
from reelwright.plans.ingest import load_workbooks
from reelwright.plans.inputs import stop_words
from reelwright.runtime import resolve_output_dir
from reelwright.sources.store import StoredTable

__all__ = ["overview_page", "insights_page", "recommendation_page"]

DEFAULT_SELECTION = Selection(
    years=tuple(range(2016, 2024)), genres=("Drama", "Action")
)
DEFAULT_FORM = {
    "title": "",
    "genres": "Crime, Thriller",
    "stars": "",
    "director": "Quillon Marrowdeep",
    "plot_summary": "A weary thief steals a map from the casino vault",
}

ROW_KEY = ("workbook_id", "row_no")


def _to_panel_rows(
    panel_name: str, chart: DataFrame, label: str, value: str, pos: Column | None = None
) -> DataFrame:
    return chart.select(
        F.lit(panel_name).alias("panel"),
        *([] if pos is None else [pos.cast("int").alias("pos")]),
        F.col(label).cast("string").alias("label"),
        F.col(value).cast("double").alias("value"),
    )


def overview_page(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Compute the overview page's metrics, yearly series and top-N lists, and write its two word clouds.

    The distinct name counts and top-N lists cover the whole catalogue, regardless of `selection`.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    films = load_workbooks(spark, data_dir, out_dir)
    filtered_films = films.filter(selection.matches())

    texts = filtered_films.unpivot([], ["director", "plot_summary"], "cloud", "text")
    word_clouds = WordCounts(
        texts, "text", stop_words(spark, data_dir), by=["cloud"]
    ).cloud()
    StoredTable(spark, f"{out_dir}/word_clouds").replace(word_clouds)

    metrics = charts.headline_metrics(facet_totals(filtered_films))
    yearly_stats = charts.films_by_year(facet_totals(filtered_films)).toDF(
        "label", "movies_by_year", "rating_by_year"
    )
    panels = [
        _to_panel_rows(
            "metric", metrics.unpivot([], None, "label", "value"), "label", "value"
        ),
        _to_panel_rows(
            "metric",
            charts.count_distinct_names(films).unpivot([], None, "label", "value"),
            "label",
            "value",
        ),
        yearly_stats.unpivot("label", None, "panel", "value").withColumn(
            "label", F.col("label").cast("string")
        ),
        _to_panel_rows(
            "top_stars", charts.top_stars_by_appearances(films), "star", "appearances"
        ),
        _to_panel_rows(
            "top_genres",
            charts.top_genres_by_count(facet_totals(films)),
            "genre",
            "film_count",
        ),
    ]
    return reduce(DataFrame.unionByName, panels)


def insights_page(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Compute the insights page's six charts. The top-rated genres chart ignores `selection`."""
    films = load_workbooks(spark, data_dir, out_dir)
    filtered_films = films.filter(selection.matches())
    totals = facet_totals(filtered_films)
    rank = F.col("rank")
    bucket_order = F.array_position(F.lit(list(charts.LENGTH_BANDS)), F.col("band"))
    panels = [
        _to_panel_rows(
            "top_mpaa", charts.top_mpaa_by_count(totals), "mpaa", "film_count", rank
        ),
        _to_panel_rows(
            "minutes_by_mpaa",
            charts.minutes_by_mpaa(totals),
            "mpaa",
            "mean_minutes",
            rank,
        ),
        _to_panel_rows(
            "top_rated_genres",
            charts.best_rated_genres(facet_totals(films)),
            "genre",
            "mean_rating",
            rank,
        ),
        _to_panel_rows(
            "duration_bands",
            charts.films_by_length_band(totals),
            "band",
            "film_count",
            bucket_order,
        ),
        _to_panel_rows(
            "top_directors",
            charts.most_voted_directors(filtered_films),
            "director",
            "total_votes",
            rank,
        ),
        _to_panel_rows(
            "top_titles",
            charts.most_voted_titles(filtered_films),
            "title",
            "votes",
            rank,
        ),
    ]
    return reduce(DataFrame.union, panels)


def recommendation_page(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conditions: Mapping[str, str] = DEFAULT_FORM,
    top_n: int = TOP_N,
    skip: int = DEFAULT_SKIP,
) -> DataFrame:
    """Recommend titles matching the recommendation page's search form, ignoring blank fields."""
    texts = load_workbooks(spark, data_dir, out_dir).select(
        *ROW_KEY, "title", full_text().alias("text")
    )
    recommendations = LexicalIndex.fit(texts, stop_words(spark, data_dir)).recommend(
        conditions, top_n, skip, ROW_KEY
    )
    return recommendations.select("rank", *ROW_KEY, "title", "score")
