import random
from collections import defaultdict

import pytest

from reelwright.operators import centrality
from reelwright.runtime import create_literal_df
from tests.helpers import assert_same_rows, collect_dicts


@pytest.mark.parametrize("small_cast", [1, 4, 100])
def test_page_rank_is_independent_of_cast_size_threshold(
    spark, monkeypatch, small_cast
):
    monkeypatch.setattr(centrality, "COSTARS_PER_PART", 5)
    monkeypatch.setattr(centrality, "CIRCLES_PER_PART", 2)
    monkeypatch.setattr(centrality, "CLASS_RATIO", 3)
    rng = random.Random(3)
    casts = [
        rng.sample(range(40), size) for size in (1, 2, 2, 3, 3, 4, 4, 4, 6, 12, 12, 20)
    ] + [[77]]
    neighbours = defaultdict(set)
    for cast in casts:
        for star in cast:
            neighbours[star] |= set(cast) - {star}
    neighbours = {star: costars for star, costars in neighbours.items() if costars}
    ranks = dict.fromkeys(neighbours, 1 / len(neighbours))
    for _ in range(3):
        contribs = {
            star: ranks[star] / len(costars) for star, costars in neighbours.items()
        }
        ranks = {
            star: 0.15 / len(ranks) + 0.85 * sum(map(contribs.get, costars))
            for star, costars in neighbours.items()
        }

    rows = [(film_id, star) for film_id, cast in enumerate(casts) for star in cast]
    graph = centrality.CostarGraph(
        create_literal_df(spark, rows, "films_id bigint, star_id bigint"), small_cast
    )
    expected = [
        {"star_id": star, "costars": len(neighbours[star]), "centrality": rank}
        for star, rank in ranks.items()
    ]
    assert_same_rows(collect_dicts(graph.page_rank(iterations=3)), expected)


def test_large_cast_is_not_expanded_into_pairwise_edges(spark):
    credits_df = spark.range(100_000).selectExpr("0L AS films_id", "id AS star_id")
    ranks_df = centrality.CostarGraph(credits_df).page_rank(iterations=2)
    assert (
        ranks_df.filter(
            "costars = 99999 AND abs(centrality * 100000 - 1) < 1e-9"
        ).count()
        == 100_000
    )


def test_medium_casts_do_not_fragment_large_cast(spark):
    credits_df = spark.range(50_000).selectExpr(
        "explode(array(-1, id DIV 500)) AS films_id", "id AS star_id"
    )
    assert [
        layer.links.count() for layer in centrality.CostarGraph(credits_df).circles
    ] == [1, 0]
