"""k-means clustering of L2-normalized embeddings.

Both seeding and Lloyd iterations scan all rows in parallel. Input rows need a bigint `id` and an `embedding`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwright.operators.blocks import (
    row_norms,
    matrix_to_list_array,
    to_matrix,
    normalize_rows,
)

_ROW_BATCH_SIZE = 1024
_DISTANCE_EPSILON = 1e-12


class Clustering(NamedTuple):
    """A fitted model: `anchors` are the centres used to assign points, and `means` are the resulting cluster means."""

    anchors: np.ndarray
    means: np.ndarray


def sum_vectors(df: DataFrame, key: str) -> DataFrame:
    """Sum `vector` element-wise per `key`, distributing the work across tasks by element."""
    sums = (
        df.select(key, F.posexplode("vector"))
        .groupBy(key, "pos")
        .agg(F.sum("col").alias("total"))
    )
    return sums.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("pos", "total")))["total"].alias("vector")
    )


def _find_nearest_centres(
    points: np.ndarray, centres: np.ndarray, n_nearest: int = 1
) -> np.ndarray:
    """Return the indices of the `n_nearest` centres closest to each point."""
    squared_norms = np.einsum("ij,ij->i", centres, centres)
    nearest = []
    for start in range(0, len(points), _ROW_BATCH_SIZE):
        relative_distances = (
            squared_norms - 2 * points[start : start + _ROW_BATCH_SIZE] @ centres.T
        )
        nearest.append(
            relative_distances.argmin(axis=1)[:, None]
            if n_nearest == 1
            else relative_distances.argsort(axis=1)[:, :n_nearest]
        )
    return np.concatenate(nearest)


def cluster_sums(values: np.ndarray, labels: np.ndarray, n_clusters: int) -> np.ndarray:
    """Sum the rows of `values` by cluster label, returning one row per cluster."""
    order = np.argsort(labels, kind="stable")
    groups = np.split(
        values[order], np.searchsorted(labels[order], np.arange(1, n_clusters))
    )
    return np.array([group.sum(axis=0) for group in groups])


def cluster_block(
    points: np.ndarray, n_clusters: int, iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run k-means locally on one task's points, returning their labels and up to `n_clusters` cluster means."""
    means = np.unique(np.random.default_rng(0).permutation(points)[:n_clusters], axis=0)
    for _ in range(iterations):
        _, labels, sizes = np.unique(
            _find_nearest_centres(points, means)[:, 0],
            return_inverse=True,
            return_counts=True,
        )
        means = cluster_sums(points, labels, len(sizes)) / sizes[:, None]
    return labels, means


def _sample_centres(
    points: DataFrame, centres: np.ndarray, n_samples: int
) -> np.ndarray:
    """Extend `centres` with up to `n_samples` points, sampled in proportion to squared distance from the nearest one."""

    def select_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = normalize_rows(to_matrix(batch["embedding"]))
            sq_distances = (
                row_norms(
                    vectors - centres[_find_nearest_centres(vectors, centres)[:, 0]]
                )
                ** 2
                if len(centres)
                else np.ones(len(vectors))
            )
            eligible = np.flatnonzero(sq_distances > _DISTANCE_EPSILON)
            sample_keys = batch["wait"].to_numpy()[eligible] / sq_distances[eligible]
            selected = np.argsort(sample_keys)[:n_samples]
            yield pa.record_batch(
                [
                    sample_keys[selected],
                    matrix_to_list_array(vectors[eligible[selected]]),
                ],
                ["wait", "point"],
            )

    # Taking the smallest keys (exponential variate / weight) gives a weighted sample regardless of partitioning.
    exp_variate = -F.log1p(
        F.xxhash64("id", F.lit(len(centres))) / 2.0**64 * (1 - 1e-15) - 0.5
    )
    candidates = points.select("embedding", exp_variate.alias("wait")).mapInArrow(
        select_candidates, "wait double, point array<double>"
    )
    for _, point in candidates.orderBy("wait").take(n_samples):
        if (
            not len(centres)
            or row_norms(centres - point).min() ** 2 > _DISTANCE_EPSILON
        ):
            centres = np.vstack([centres, point])
    return centres


def seed_centres(
    points: DataFrame, n_clusters: int, dimension: int, passes: int = 3
) -> np.ndarray:
    """Choose initial centres in a few passes with scalable k-means++ (Bahmani et al., 2012).

    Returns `n_clusters` distinct points, or all distinct points if there are fewer.
    """
    centres = np.zeros((0, dimension))
    previous_count = -1
    while previous_count < len(centres) < n_clusters:
        previous_count = len(centres)
        centres = _sample_centres(
            points, centres, min(-(-n_clusters // passes), n_clusters - len(centres))
        )
    return centres


def _lloyd_pass(
    points: DataFrame, centres: np.ndarray, previous_centres: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run one Lloyd iteration, returning the new means and the fraction reassigned since `previous_centres`."""

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centres), centres.shape[1] + 2))
        for batch in batches:
            vectors = normalize_rows(to_matrix(batch["embedding"]))
            labels = _find_nearest_centres(vectors, centres)[:, 0]
            is_reassigned = (
                labels != _find_nearest_centres(vectors, previous_centres)[:, 0]
            )
            totals += cluster_sums(
                np.column_stack([vectors, np.ones(len(vectors)), is_reassigned]),
                labels,
                len(centres),
            )
        yield pa.record_batch(
            [np.arange(len(centres)), matrix_to_list_array(totals)],
            ["cluster", "vector"],
        )

    partial_sums = points.select("embedding").mapInArrow(
        compute_partial_sums, "cluster bigint, vector array<double>"
    )
    totals = to_matrix(
        sum_vectors(partial_sums, "cluster")
        .toArrow()
        .sort_by("cluster")["vector"]
        .combine_chunks()
    )
    sums = totals[:, :-2]
    sizes = totals[:, -2:-1]
    reassigned_counts = totals[:, -1]
    return (
        np.where(sizes > 0, sums / np.maximum(sizes, 1), centres),
        reassigned_counts.sum() / sizes.sum(),
    )


def fit_clusters(
    points: DataFrame, n_clusters: int, dimension: int, tolerance: float = 0.015
) -> Clustering:
    """Fit k-means on materialised `points`, stopping when the fraction that changes cluster is at most `tolerance`."""
    centres = seed_centres(points, n_clusters, dimension)
    if not len(centres):
        return Clustering(np.zeros((1, dimension)), np.zeros((1, dimension)))
    means, _ = _lloyd_pass(points, centres, centres)
    while True:
        next_means, reassigned_fraction = _lloyd_pass(points, means, centres)
        if reassigned_fraction <= tolerance:
            return Clustering(centres, means)
        centres, means = means, next_means


def assign_clusters(points: DataFrame, clustering: Clustering) -> DataFrame:
    """Return (id, cluster_id, distance): each point's cluster and its Euclidean distance to that cluster's mean."""
    centres, means = clustering

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = normalize_rows(to_matrix(batch["embedding"]))
            labels = _find_nearest_centres(vectors, centres)[:, 0].astype(np.int32)
            distances = np.linalg.norm(vectors - means[labels], axis=1)
            yield pa.record_batch(
                [batch["id"], labels, distances], ["id", "cluster_id", "distance"]
            )

    return points.select("id", "embedding").mapInArrow(
        assign, "id bigint, cluster_id int, distance double"
    )


def with_nearest_centres(
    rows: DataFrame, centres: np.ndarray, n_nearest: int
) -> DataFrame:
    """Add a `centres` column with the indices of the `n_nearest` centres closest to each normalized embedding."""
    broadcast_centres = rows.sparkSession.sparkContext.broadcast(centres)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = _find_nearest_centres(
                normalize_rows(to_matrix(batch["embedding"])),
                broadcast_centres.value,
                n_nearest,
            )
            yield batch.append_column(
                "centres", matrix_to_list_array(nearest.astype(np.int32))
            )

    return rows.mapInArrow(
        assign,
        StructType(
            rows.schema.fields + StructType.fromDDL("centres array<int>").fields
        ),
    )


def centres_to_dataframe(spark: SparkSession, centres: np.ndarray) -> DataFrame:
    """Convert a matrix of centres to a (cluster_id, centre) DataFrame for storage."""
    table = pa.table(
        {
            "cluster_id": np.arange(len(centres), dtype=np.int32),
            "centre": matrix_to_list_array(centres),
        }
    )
    return spark.createDataFrame(table).coalesce(1)


def centres_to_matrix(stored: DataFrame) -> np.ndarray:
    """Collect the stored output of `centres_to_dataframe` into a matrix ordered by cluster ID."""
    return to_matrix(stored.toArrow().sort_by("cluster_id")["centre"].combine_chunks())
