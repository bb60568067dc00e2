import shutil

import numpy as np
import pyarrow as pa
import pytest

from reelwright.operators import matching
from reelwright.operators.blocks import matrix_to_list_array, normalize_rows
from reelwright.operators.search import LexicalIndex, create_single_search
from reelwright.operators.tfidf import Vocabulary
from reelwright.plans import plots
from reelwright.runtime import create_literal_df
from reelwright.schemas import TABLE_SCHEMAS
from tests.helpers import allocating_under, collect_sorted_tuples

FILMS = [
    (1, "One", "space war space", "slanted"),
    (2, "Two", "space drama", "east"),
    (3, "Three", "war drama hanks", "north"),
    (4, "Four", "the comedy", "west"),
]
WORD_VECTORS = {"slanted": [3, 4], "east": [1, 0], "north": [0, 2], "west": [-1, 0]}


@pytest.fixture(scope="module")
def films(spark):
    return create_literal_df(
        spark, FILMS, "id bigint, title string, text string, plot_summary string"
    )


@pytest.fixture(scope="module")
def stop_list(spark):
    return create_literal_df(spark, [("the",)], "word string")


@pytest.fixture(scope="module")
def lexical_index(films, stop_list):
    return LexicalIndex.fit(films, stop_list)


def collect_scores_by_id(results_df):
    return [
        score for _, score in collect_sorted_tuples(results_df.select("id", "score"))
    ]


def test_vocabulary_is_truncated_by_frequency_then_term(films, stop_list):
    assert collect_sorted_tuples(
        Vocabulary.fit(films, "text", stop_list, size=2).frame()
    ) == [
        ("drama", 0, 2, 2, pytest.approx(1.510826)),
        ("space", 1, 3, 2, pytest.approx(1.510826)),
    ]


@pytest.mark.parametrize(
    ("conditions", "expected"),
    [
        ({"title": "space"}, [0.894427, 0.707107, 0, 0]),
        (
            {"title": "SPACE", " Plot Summary ": "drama"},
            [0.447214, 0.707107, 0.263203, 0],
        ),
        ({"title": "space", "director": "nobody"}, [0.447214, 0.353553, 0, 0]),
        ({"title": "space", "year": "drama", "stars": ""}, [0.894427, 0.707107, 0, 0]),
        ({"year": "space"}, []),
    ],
)
def test_keyword_scores_match_hand_computed_values(
    spark, lexical_index, conditions, expected
):
    single_results_df = lexical_index.recommend(conditions, top_n=4, skip=0)
    batch_results_df = lexical_index.recommend_all(
        create_single_search(spark, conditions), top_n=4, skip=0
    )
    assert collect_scores_by_id(single_results_df) == pytest.approx(expected, abs=1e-6)
    assert collect_scores_by_id(batch_results_df) == pytest.approx(expected, abs=1e-6)


def test_recommend_skips_top_match_by_default(lexical_index):
    assert collect_sorted_tuples(
        lexical_index.recommend({"title": "space"}, top_n=2).select("rank", "id")
    ) == [(1, 2), (2, 3)]


def test_scorer_avoids_copying_large_batch_and_breaks_ties_by_lowest_id():
    embeddings = np.random.default_rng(0).normal(size=(10_000, 384))
    embeddings[::1000] = embeddings[0]
    ids = np.arange(10_000)[::-1]
    query_vectors = normalize_rows(embeddings[:20])
    film_batch = pa.record_batch(
        {"id": ids, "embedding": matrix_to_list_array(embeddings)}
    )
    search_batch = pa.record_batch(
        {"search_id": np.arange(20), "embedding": matrix_to_list_array(query_vectors)}
    )
    with allocating_under(megabytes=20):
        (matches,) = matching._Scorer(5, ["search_id"]).run(
            search_batch, film_batch, [(np.arange(20), np.arange(10_000))]
        )
    scores = (query_vectors @ normalize_rows(embeddings).T).round(6)
    assert matches["id"].to_pylist() == [
        film_id for row in scores for film_id in ids[np.lexsort((ids, -row))[:5]]
    ]
