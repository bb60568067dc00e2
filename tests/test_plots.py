from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from reelwright.operators import clustering, semantic, tagging
from reelwright.operators.blocks import matrix_to_list_array, to_matrix
from reelwright.operators.clustering import centres_to_matrix
from reelwright.operators.tagging import LabelModel
from reelwright.plans import plots, plots_sql
from reelwright.plans.inputs import load_lexicon_encoder
from reelwright.sources.store import StoredTable
from reelwright.sources.tables import read_table
from tests.brute_force import ReferenceFeatures, l2_normalise
from tests.helpers import (
    allocating_under,
    read_records,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)
from tests.odd_catalogue import TABLES


def test_approx_search_meets_recall_target_with_exact_scores(spark, data_dir):
    features = ReferenceFeatures(data_dir)
    embeddings = dict(zip(*features.movie_plots()))
    searches = {
        search["search_id"]: search["conditions"]
        for search in read_records(data_dir, "searches")
    }
    exact = run_sql(data_dir, plots_sql.NEAREST_PLOTS)
    cutoff_scores = {
        (row["search_id"], row["pos"]): row["score"]
        for row in exact
        if row["rank"] == 5
    }

    results = collect_sorted_tuples(plots.approx_semantic_search(spark, data_dir))
    assert [row[:3] for row in results] == sorted(
        (*query, rank) for query in cutoff_scores for rank in range(1, 6)
    )
    assert len(
        {(search_id, pos, movie_id) for search_id, pos, _, movie_id, _ in results}
    ) == len(results)
    for search_id, pos, _, movie_id, score in results:
        (query_vector,) = l2_normalise(
            features.embed([searches[search_id][pos - 1]["text"]])
        )
        assert score == pytest.approx(query_vector @ embeddings[movie_id], abs=1e-7)
    assert (
        np.mean(
            [
                score >= cutoff_scores[search_id, pos] - 1e-6
                for search_id, pos, _, _, score in results
            ]
        )
        >= 0.9
    )


def test_plot_index_contains_each_film_once_and_search_scans_small_fraction(
    spark, sample_dir, out_dir, monkeypatch
):
    monkeypatch.setattr(semantic, "SHARD_ROWS", 300)
    cell_sizes = dict(plots.build_plot_index(spark, sample_dir, out_dir).collect())
    index, (ids, points) = (
        plots.load_or_build_index(spark, sample_dir, out_dir),
        ReferenceFeatures(sample_dir).movie_plots(),
    )
    cell_by_movie = dict(collect_sorted_tuples(index.plots.select("id", "bucket")))
    region_by_cell = dict(collect_sorted_tuples(index.cells.select("id", "bucket")))
    assert sorted(cell_by_movie) == sorted(ids) and cell_sizes == Counter(
        cell_by_movie.values()
    )
    assert [region_by_cell[cell_by_movie[movie_id]] for movie_id in ids] == list(
        squared_distances(points, index.regions).argmin(axis=1)
    )
    routes = index.route(read_table(spark, sample_dir, "searches")).collect()
    assert np.mean(
        [sum(cell_sizes[cell] for cell in route.buckets) for route in routes]
    ) < 0.1 * len(ids)


def squared_distances(points, centres):
    return np.maximum(1 - 2 * points @ centres.T + (centres**2).sum(axis=1), 0)


def baseline_k_means_error(points, seed):
    centres = points[np.random.default_rng(seed).choice(len(points), 24, replace=False)]
    for _ in range(60):
        assignments = squared_distances(points, centres).argmin(axis=1)
        centres = np.array(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    return squared_distances(points, centres).min(axis=1).sum()


def test_clusters_converge_with_error_close_to_baseline_k_means(
    spark, data_dir, out_dir
):
    nonzero_points = {
        movie_id: point
        for movie_id, point in zip(*ReferenceFeatures(data_dir).movie_plots())
        if point.any()
    }
    ids, clusters, distances = map(
        np.array,
        zip(*collect_sorted_tuples(plots.plot_clusters(spark, data_dir, out_dir))),
    )
    assert list(ids) == sorted(nonzero_points) and set(clusters) <= set(range(24))

    points = np.array([nonzero_points[movie_id] for movie_id in ids])
    centres = centres_to_matrix(StoredTable(spark, f"{out_dir}/plot_centres").read())
    for cluster in set(clusters):
        assert np.allclose(centres[cluster], points[clusters == cluster].mean(axis=0))
    assert np.allclose(distances, np.linalg.norm(points - centres[clusters], axis=1))
    assert (
        np.mean(squared_distances(points, centres).min(axis=1) >= distances**2 - 1e-9)
        >= 0.98
    )
    assert (distances**2).sum() <= 1.1 * np.median(
        [baseline_k_means_error(points, seed) for seed in range(3)]
    ) + 1e-9
    unique_points, inverse_indices = np.unique(
        points.round(9), axis=0, return_inverse=True
    )
    assert len(set(zip(inverse_indices, clusters))) == len(unique_points)


def labels_of(film):
    return {genre.strip(" ") for genre in (film["genres"] or "").split(",")} - {""}


def split_by_year(data_dir):
    films = [film for film in read_records(data_dir, "movies") if film["plot_summary"]]
    older_films = [
        film for film in films if film["year"] is not None and film["year"] < 2023
    ]
    train_films = {film["movie_id"]: film for film in older_films if labels_of(film)}
    return train_films, {
        film["movie_id"]: film for film in films if film["movie_id"] not in train_films
    }


def test_stored_model_suggests_genre_for_every_non_training_film(
    spark, data_dir, out_dir
):
    train_films, test_films = split_by_year(data_dir)
    suggestions = collect_sorted_tuples(plots.suggest_genres(spark, data_dir, out_dir))
    assert [row[:2] for row in suggestions] == sorted(
        (movie_id, bool(labels_of(film))) for movie_id, film in test_films.items()
    )
    assert {row[2] for row in suggestions} <= set().union(
        *map(labels_of, train_films.values())
    )

    genres_by_plot = defaultdict(set)
    for movie_id, _, genre in suggestions:
        genres_by_plot[test_films[movie_id]["plot_summary"]].add(genre)
    assert all(len(genres) == 1 for genres in genres_by_plot.values())

    model = LabelModel(StoredTable(spark, f"{out_dir}/genre_model").read())
    movies_df = read_table(spark, data_dir, "movies").select("movie_id", "plot_summary")
    predictions = dict(
        model.predict(
            movies_df, "plot_summary", load_lexicon_encoder(spark, data_dir)
        ).collect()
    )
    assert all(predictions[movie_id] == genre for movie_id, _, genre in suggestions)


def test_suggestions_beat_majority_class_baseline_on_held_out_films(spark, sample_dir):
    train_films, test_films = split_by_year(sample_dir)
    ((majority_label, _),) = Counter(
        label for film in train_films.values() for label in labels_of(film)
    ).most_common(1)
    held_out = plots.suggest_genres(spark, sample_dir).filter("labelled").collect()
    accuracy = np.mean(
        [row.suggested_genre in labels_of(test_films[row.movie_id]) for row in held_out]
    )
    baseline = np.mean(
        [majority_label in labels_of(test_films[row.movie_id]) for row in held_out]
    )
    assert accuracy >= baseline + 0.15


def test_rarest_label_can_be_suggested_with_high_label_cardinality(spark, tmp_path):
    common_films = [
        {"genres": f"Genre {n % 1200}", "plot_summary": "pilot", "year": 2000}
        for n in range(2400)
    ]
    films = [
        *common_films,
        {"genres": "Rare", "plot_summary": "rival", "year": 2000},
        {"plot_summary": "rival"},
    ]
    movies = [{"movie_id": n, **film} for n, film in enumerate(films)]
    data_dir = write_tables(tmp_path, movies=movies, lexicon=TABLES["lexicon"])
    assert collect_sorted_tuples(plots.suggest_genres(spark, data_dir)) == [
        (2401, False, "Rare")
    ]


def test_clustering_iterates_until_convergence(monkeypatch):
    reassignment_rates = iter([0.5] * 80 + [0.0])
    monkeypatch.setattr(clustering, "seed_centres", lambda *_: np.zeros((1, 1)))
    monkeypatch.setattr(
        clustering,
        "_lloyd_pass",
        lambda points, centres, previous: (centres + 1, next(reassignment_rates)),
    )
    assert clustering.fit_clusters(None, 1, 1).means.item() == 80


def test_compute_moments_does_not_copy_large_batch_per_label():
    embeddings = np.random.default_rng(0).normal(size=(9000, 384))
    batch = pa.record_batch(
        {
            "labels": [["Drama", "War"], None, ["War"]] * 3000,
            "embedding": matrix_to_list_array(embeddings),
        }
    )
    with allocating_under(megabytes=24):
        partial_sums = list(tagging._compute_moments([batch]))
    sums = defaultdict(float)
    for partial in partial_sums:
        for key, vector in zip(
            partial["key"].to_pylist(), to_matrix(partial["vector"]), strict=True
        ):
            sums[key["label"] or key["feature"]] += vector
    features = np.column_stack([l2_normalise(embeddings), np.ones(9000)])
    assert np.allclose(
        [sums[feature_index] for feature_index in range(385)], features.T @ features
    )
    assert np.allclose(sums["Drama"], features[::3].sum(axis=0))
    assert np.allclose(
        sums["War"], features[::3].sum(axis=0) + features[2::3].sum(axis=0)
    )
