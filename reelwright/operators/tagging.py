"""Predict labels, such as genres, from embeddings using ridge regression.

All labels share one Gram matrix, so training takes a single pass regardless of the number of labels per film.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.operators.blocks import matrix_to_list_array, to_matrix, normalize_rows
from reelwright.operators.clustering import cluster_sums, sum_vectors
from reelwright.operators.encoders import Encoder
from reelwright.runtime import slice_batches, materialise, scratch_table

RIDGE_PENALTY = 1.0

# Approximate number of labels whose weights are sent to tasks at once. More labels require more passes.
LABELS_PER_PASS = 1000


def _feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack(
        [normalize_rows(to_matrix(batch["embedding"])), np.ones(len(batch))]
    )


def _to_keyed_batch(
    keys: list[tuple[int | None, str | None]], vectors: np.ndarray
) -> pa.RecordBatch:
    key_array = pa.array(keys, pa.struct({"feature": pa.int32(), "label": pa.string()}))
    return pa.record_batch(
        [key_array, matrix_to_list_array(vectors)], ["key", "vector"]
    )


def _compute_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield feature sums keyed by `label` for each batch slice, then the task's Gram matrix rows keyed by `feature`."""
    gram = None
    for batch in slice_batches(batches):
        features = _feature_matrix(batch)
        labels = batch["labels"].flatten().dictionary_encode()
        gram = features.T @ features + (0 if gram is None else gram)
        repeated_features = np.repeat(
            features, batch["labels"].value_lengths().fill_null(0).to_numpy(), axis=0
        )
        if label_names := labels.dictionary.tolist():
            sums = cluster_sums(
                repeated_features, labels.indices.to_numpy(), len(label_names)
            )
            yield _to_keyed_batch([(None, name) for name in label_names], sums)
    if gram is not None:
        yield _to_keyed_batch([(i, None) for i in range(len(gram))], gram)


def _update_best_labels(
    model: pa.RecordBatch, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Update each row's `label` and `estimate` if a label in `model` scores higher."""
    weights = to_matrix(model["weights"])
    for batch in slice_batches(batches):
        scores = _feature_matrix(batch) @ weights.T
        new_best = scores.max(axis=1)
        prev_best = batch["estimate"].to_numpy()
        label = pc.if_else(
            new_best > prev_best,
            model["label"].take(scores.argmax(axis=1)),
            batch["label"],
        )
        passthrough = batch.drop_columns(["label", "estimate"])
        yield passthrough.append_column("label", label).append_column(
            "estimate", pa.array(np.maximum(new_best, prev_best))
        )


@dataclass(frozen=True)
class LabelModel:
    """One-vs-rest linear classifier over normalised text embeddings, stored as a `table` of (label, weights).

    The last weight is the intercept. The number of labels is unbounded.
    """

    table: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, text_col: str, encoder: Encoder) -> LabelModel:
        """Fit weights for every label in the array column `labels`, using embeddings of `text_col` as features."""
        embedded = encoder.encode(
            df.select(F.array_compact("labels").alias("labels"), text_col), text_col
        )
        partial_moments = embedded.mapInArrow(
            _compute_moments,
            "key struct<feature: int, label: string>, vector array<double>",
        )
        moments = scratch_table(
            sum_vectors(partial_moments, "key").select("key.*", "vector")
        )
        gram = (
            moments.dropna(subset="feature")
            .toArrow()
            .sort_by("feature")["vector"]
            .combine_chunks()
        )
        if not len(gram):
            raise ValueError("There are no labelled rows to learn from")
        inverse = np.linalg.inv(to_matrix(gram) + RIDGE_PENALTY * np.eye(len(gram)))

        def solve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    [
                        batch["label"],
                        matrix_to_list_array(to_matrix(batch["vector"]) @ inverse),
                    ],
                    ["label", "weights"],
                )

        return cls(
            moments.dropna(subset="label").mapInArrow(
                solve, "label string, weights array<double>"
            )
        )

    def predict(self, df: DataFrame, text_col: str, encoder: Encoder) -> DataFrame:
        """Replace `text_col` with the highest-scoring `label`."""
        predictions = encoder.encode(df, text_col).withColumns(
            {"label": F.lit(None).cast("string"), "estimate": F.lit(-math.inf)}
        )
        num_passes = math.ceil(self.table.count() / LABELS_PER_PASS)
        for i in range(num_passes):
            model_shard = (
                self.table.filter(F.pmod(F.hash("label"), F.lit(num_passes)) == i)
                .toArrow()
                .sort_by("label")
            )
            if len(model_shard):
                (model,) = model_shard.combine_chunks().to_batches()
                predictions = (
                    materialise(predictions) if i else predictions
                ).mapInArrow(partial(_update_best_labels, model), predictions.schema)
        return predictions.select(
            *(name for name in df.columns if name != text_col), "label"
        )
