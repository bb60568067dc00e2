from decimal import Decimal

import pytest

from reelwright import runtime
from reelwright.operators.facets import Selection, mean, join_selections
from reelwright.operators.words import with_terms
from reelwright.plans import clouds, clouds_sql, dashboard, dashboard_sql
from reelwright.plans.inputs import read_films_with_arrays, stop_words
from reelwright.runtime import create_literal_df
from reelwright.schemas import TABLE_SCHEMAS
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)


@pytest.mark.parametrize(
    "selection",
    [
        Selection(),
        Selection(years=["All", 2020], genres=["War"]),
        Selection([2020, "0"], ["R"]),
        Selection(["2020", "TBA", "02019"]),
        Selection(genres=[]),
    ],
)
def test_selection_predicate_matches_saved_filter_join(spark, odd_dir, selection):
    films_df = read_films_with_arrays(spark, odd_dir)
    filter_row = (
        1,
        [str(year) for year in selection.years],
        selection.mpaas,
        selection.genres,
    )
    joined_df = join_selections(
        films_df,
        create_literal_df(spark, [filter_row], TABLE_SCHEMAS["dashboard_filters"]),
    )
    assert collect_sorted_tuples(
        films_df.filter(selection.matches()).select("movie_id")
    ) == collect_sorted_tuples(joined_df.select("movie_id"))


def test_mean_rounds_half_up_without_double_rounding(spark):
    # The first mean is 7.049999, which would become 7.1 if first rounded to five decimal places.
    rows = [(1, Decimal("704999.9"), 100_000), (2, Decimal("14.5"), 2)]
    totals_df = create_literal_df(
        spark, rows, "id int, rating_sum decimal(13,1), rating_count bigint"
    )
    means_df = totals_df.groupBy("id").agg(mean("rating", "decimal(3,1)"))
    assert collect_sorted_tuples(means_df) == [(1, Decimal("7.0")), (2, Decimal("7.3"))]


def test_selections_above_broadcast_threshold_match_same_films(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 0)
    expected = run_sql(odd_dir, dashboard_sql.SELECTED_FILMS)
    assert_same_rows(
        collect_dicts(dashboard.facet_filter_films(spark, odd_dir)), expected
    )


def test_approx_distinct_people_is_within_five_percent(spark, data_dir):
    exact = {
        row["period"]: row
        for row in run_sql(data_dir, dashboard_sql.EXACT_DISTINCT_PEOPLE)
    }
    estimated = collect_dicts(dashboard.approx_distinct_people(spark, data_dir))
    assert sorted(row["period"] for row in estimated) == sorted(exact)
    for row in estimated:
        assert row["film_count"] == exact[row["period"]]["film_count"]
        for column in ("directors", "stars"):
            assert row[column] == pytest.approx(
                exact[row["period"]][column], rel=0.05, abs=2
            )


def test_approx_top_terms_are_within_error_bounds(spark, data_dir):
    exact = {
        row["term"]: row["occurrences"]
        for row in run_sql(data_dir, clouds_sql.EXACT_PLOT_TERMS)
    }
    total = sum(exact.values())
    estimated = clouds.approx_top_plot_terms(spark, data_dir).collect()
    assert {term for term, count in exact.items() if count >= 0.002 * total} <= {
        row.term for row in estimated
    }
    for row in estimated:
        assert row.total_terms == total
        assert exact[row.term] >= 0.001 * total
        assert abs(row.estimate - exact[row.term]) <= 0.0005 * total


def test_stop_word_join_matches_inline_filter(spark, odd_dir):
    args = (
        read_films_with_arrays(spark, odd_dir),
        "movie_id",
        "plot_summary",
        stop_words(spark, odd_dir),
    )
    assert_same_rows(
        collect_dicts(with_terms(*args, max_inline=1)), collect_dicts(with_terms(*args))
    )
