"""Tests on a tiny catalogue with hand-computed expected results."""

import math
from decimal import Decimal

import numpy as np
import pytest

from reelwright.plans import clouds, dashboard, reports
from tests.helpers import collect_sorted_tuples, write_tables


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("tiny"),
        movies=table(
            "movie_id title year duration mpaa genres rating director stars plot_summary votes",
            (
                1,
                "A",
                2020,
                "1h 30min",
                "R",
                "War, Drama,War",
                Decimal("7.0"),
                "Dee",
                "Sam, Jo",
                "Red Fox, the " * 12,
                10,
            ),
            (
                2,
                "B",
                2020,
                "45min",
                None,
                "Drama",
                Decimal("7.5"),
                None,
                "Sam",
                "dog the " * 6 + "Dogs the " * 6,
                5,
            ),
            (3, "C", None, "R", "Unrated", "War", None, "Dee", None, "1999 the", 1),
            (
                4,
                "Dropped",
                2021,
                "2h",
                "G",
                "Noir",
                Decimal("1.0"),
                "Zed",
                "Zed",
                "red red red",
                None,
            ),
        ),
        lexicon=table("word is_stop", ("the", True)),
        dashboard_filters=table(
            "filter_id years mpaas genres",
            (1, ["All"], ["All"], ["All"]),
            (
                2,
                ["2020"],
                ["All"],
                ["War"],
            ),
            (3, [], [], []),
        ),
        films=table(
            "films_id rating votes", (1, 6.0, 10), (2, math.nan, None), (3, 9.0, 30)
        ),
        star_names=table(
            "star_id star",
            (1, "Sam"),
            (2, "Jo"),
            (3, "Unknown"),
            (4, "Idle"),
            (5, "Al"),
        ),
        films_stars=table(
            "films_stars_id films_id star_id",
            (
                1,
                1,
                1,
            ),
            (2, 1, 1),
            (3, 3, 1),
            (4, 2, 2),
            (5, 9, 2),
            (6, 1, 3),
            (7, 3, 5),
        ),
        genre_names=table("genre_id genre", (1, "War"), (2, "Drama")),
        films_genres=table(
            "films_genres_id films_id genre_id",
            (1, 1, 1),
            (2, 3, 1),
            (3, 3, 2),
            (4, 2, 9),
        ),
    )


def test_collocation_score_is_log_likelihood_ratio(spark, tiny_dir):
    # 12 of the 36 tokens are "red", and each is followed by one of the 12 "fox" tokens.
    score = -2 * (12 * math.log(1 / 3) + 24 * math.log(2 / 3))
    assert collect_sorted_tuples(clouds.plot_collocations(spark, tiny_dir)) == [
        ("red fox", 12, pytest.approx(score))
    ]


def test_word_cloud_subtracts_bigram_counts_from_unigrams_and_merges_plurals(
    spark, tiny_dir
):
    assert collect_sorted_tuples(clouds.plot_word_cloud(spark, tiny_dir)) == [
        ("dog", 12, 1.0),
        ("red fox", 12, 1.0),
    ]
    assert collect_sorted_tuples(clouds.plot_word_cloud_by_filter(spark, tiny_dir)) == [
        (1, "dog", 12, 1.0),
        (1, "red fox", 12, 1.0),
        (2, "red fox", 12, 1.0),
    ]


def test_key_metrics_round_half_up_and_count_people_over_all_films(spark, tiny_dir):
    columns = "filter_id total_movies unique_mpaa mean_minutes mean_rating unique_directors unique_genres unique_stars"
    assert collect_sorted_tuples(
        dashboard.key_metrics(spark, tiny_dir).select(columns.split())
    ) == [
        (1, 3, 2, Decimal("67.50"), Decimal("7.3"), 2, 2, 3),
        (2, 1, 1, Decimal("90.00"), Decimal("7.0"), 2, 2, 3),
        (3, 0, 0, None, None, 2, 2, 3),
    ]


def test_facet_summary_counts_each_film_once_per_group(spark, tiny_dir):
    columns = "year mpaa genre film_count total_votes mean_rating mean_minutes".split()
    a = (1, 10, 7.0, 90.0)
    b = (1, 5, 7.5, 45.0)
    c = (1, 1, None, None)
    a_and_b = (2, 15, 7.25, 67.5)
    in_2020 = {
        ("R", "War"): a,
        ("R", "Drama"): a,
        ("R", None): a,
        ("Not Rated", "Drama"): b,
        ("Not Rated", None): b,
    }
    in_2020 |= {(None, "War"): a, (None, "Drama"): a_and_b, (None, None): a_and_b}
    all_years = in_2020 | {
        ("Not Rated", "War"): c,
        ("Not Rated", None): (2, 6, 7.5, 45.0),
    }
    all_years |= {(None, "War"): (2, 11, 7.0, 90.0), (None, None): (3, 16, 7.25, 67.5)}
    expected = {
        (year, *key): value
        for year, rows in ((2020, in_2020), (None, all_years))
        for key, value in rows.items()
    }
    summary = collect_sorted_tuples(
        dashboard.facet_summary_table(spark, tiny_dir).select(columns)
    )
    assert (
        len(summary) == len(expected)
        and {row[:3]: row[3:] for row in summary} == expected
    )


def test_star_popularity_ignores_duplicate_and_orphaned_bridge_rows(spark, tiny_dir):
    columns = "rank star film_count total_votes mean_rating genres".split()
    assert collect_sorted_tuples(
        reports.star_popularity(spark, tiny_dir).select(columns)
    ) == [
        (1, "Sam", 2, 40, 7.5, "Drama, War"),
        (2, "Al", 1, 30, 9.0, "Drama, War"),
        (3, "Jo", 1, 0, None, None),
    ]
