import numpy as np
import pyarrow.parquet as pq
import pytest

from reelwright import runtime
from reelwright.operators import matching
from reelwright.runtime import create_literal_df
from tests.brute_force import exact_neighbours, l2_normalise
from tests.helpers import settings, collect_sorted_tuples


def create_items_df(spark, ids, keyword_vectors, embeddings=None):
    rows = [
        (item_id, np.flatnonzero(vector), vector[vector > 0])
        for item_id, vector in zip(ids, keyword_vectors)
    ]
    schema = "id bigint, term_ids array<int>, weights array<double>"
    if embeddings is None:
        return create_literal_df(spark, rows, schema)
    return create_literal_df(
        spark,
        [(*row, e) for row, e in zip(rows, embeddings)],
        f"{schema}, embedding array<double>",
    )


def generate_skewed_keyword_vectors(seed, num_items=360, num_terms=30):
    """Generate skewed term vectors: one third duplicates, plus near-duplicates, dense vectors and a zero vector."""
    rng = np.random.default_rng(seed)
    counts = rng.poisson(np.linspace(0.02, 0.9, num_terms) ** 2, (num_items, num_terms))
    counts[: num_items // 3 + 30] = counts[-1]
    counts[num_items // 3 + np.arange(30), rng.integers(0, num_terms, 30)] += 1
    counts[-4:-2], counts[-2] = rng.integers(1, 3, (2, num_terms)), 0
    return [int(index) - 100 for index in rng.permutation(num_items)], l2_normalise(
        counts * np.linspace(4, 1, num_terms)
    )


def generate_long_vector_clusters(num_items):
    """Generate clusters of ten vectors, each with about 80 cluster-specific terms and a low-weight last term shared by all."""
    term_mask = np.kron(np.eye(num_items // 10), np.ones((10, 100))) * (
        np.random.default_rng(0).random((num_items, 10 * num_items)) < 0.8
    )
    return list(range(num_items)), l2_normalise(
        np.column_stack(
            [term_mask * np.linspace(2, 1, 10 * num_items), np.full(num_items, 0.5)]
        )
    )


def generate_random_keyword_vectors(num_items=400, num_terms=120):
    """Generate sparse random vectors, so that two-hop neighbours are rarely direct neighbours."""
    rng = np.random.default_rng(0)
    weights = rng.uniform(1, 2, (num_items, num_terms)) * (
        rng.random((num_items, num_terms)) < 0.03
    )
    return list(range(num_items)), l2_normalise(weights)


def create_embeddings_df(spark, embeddings):
    return create_literal_df(
        spark, enumerate(embeddings), "id bigint, embedding array<double>"
    )


def make_pivot_buckets_stub(bucket_expr):
    """Return a `pivot_buckets` stub that assigns items to buckets using the SQL expression `bucket_expr`."""
    return lambda items, width, k: [
        items.selectExpr(
            "*", f"{bucket_expr} AS bucket", "true AS is_query", "true AS is_item"
        )
    ]


@pytest.fixture
def scratch(spark, monkeypatch, tmp_path):
    """Redirect scratch tables to an empty per-test directory."""
    runtime.shared_root(spark)
    monkeypatch.setattr(runtime, "shared_root", lambda _: str(tmp_path))
    return tmp_path


def read_columns_by_table(root_dir):
    """Return the column names of each Parquet table under `root_dir`."""
    return list(
        {
            part_file.parent: pq.read_schema(part_file).names
            for part_file in root_dir.rglob("*.parquet")
        }.values()
    )


def test_shuffle_waves_process_tiles_in_batches_and_leave_one_scratch_table(
    spark, monkeypatch, scratch
):
    monkeypatch.setattr(matching, "MANY_ITEMS", 1)
    monkeypatch.setattr(matching, "MIN_WAVE_ROWS", 1500)
    monkeypatch.setattr(matching, "TILE_ROWS", 50)
    shuffle_counts = []
    original_in_tiles = matching._in_tiles
    monkeypatch.setattr(
        matching,
        "_in_tiles",
        lambda df, func: shuffle_counts.append(df.count())
        or original_in_tiles(df, func),
    )
    ids, vectors = generate_skewed_keyword_vectors(seed=3)
    (bucketed_df,) = make_pivot_buckets_stub("0")(
        create_items_df(spark, ids, vectors), 1, 3
    )
    neighbours_df = matching.find_bucket_neighbours(
        bucketed_df, 3, positive=True, waves=matching.ShuffleWaves(len(ids))
    )
    assert collect_sorted_tuples(neighbours_df.drop("score")) == exact_neighbours(
        ids, vectors, 3
    )
    assert (
        max(shuffle_counts) < sum(shuffle_counts) / 2
        and len(read_columns_by_table(scratch)) == 1
    )
