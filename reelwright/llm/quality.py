"""Quality classifier: a Bradley-Terry model trained on preference pairs and thresholded at a corpus quantile."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.llm.frames import exclude_doc_ids
from reelwright.llm.memory import small_batches
from reelwright.llm.text_features import extract_text_features
from reelwright.llm.words import slices
from reelwright.runtime import create_literal_df, scratch_table

PASS_THRESHOLD = 0.3

_KNOT_QUANTILES = (0.001, 0.03, 0.1, 0.25, 0.5, 0.75, 0.9, 0.97, 0.999)
_L2_PENALTY = 1.0
_TOLERANCE = 1e-6
_BINS_PER_UNIT = 256


@dataclass(frozen=True)
class Ranker:
    """A Bradley-Terry model in which a text's strength is the sum of one piecewise-linear function per feature.

    The probability that one text is preferred to another is the sigmoid of their difference in strength.
    """

    knots: tuple[np.ndarray, ...] = ()
    heights: tuple[np.ndarray, ...] = ()

    def strengths(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and the predicted `strength` for every row."""

        def predict_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                terms = map(
                    np.interp,
                    extract_text_features(batch["text"]).T,
                    self.knots,
                    self.heights,
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "strength": sum(terms, np.zeros(len(batch))),
                    }
                )

        return docs.select("doc_id", "text").mapInArrow(
            predict_batches, "doc_id bigint, strength double"
        )


def _extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "features": list(extract_text_features(batch["text"])),
            }
        )


def _minimise_pairwise_loss(feature_diffs: np.ndarray) -> np.ndarray:
    """Minimise the logistic loss on feature differences (better minus worse) by Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(feature_diffs @ weights)).sum()
            + _L2_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(feature_diffs.shape[1])
    while True:
        error_prob = 0.5 - 0.5 * np.tanh(feature_diffs @ weights / 2)
        neg_gradient = error_prob @ feature_diffs - _L2_PENALTY * weights
        hessian = (
            feature_diffs.T * (error_prob * (1 - error_prob))
        ) @ feature_diffs + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, neg_gradient)
        if step @ neg_gradient < _TOLERANCE:
            return weights
        while loss(weights + step) > loss(weights):
            step /= 2
        weights = weights + step


def build_preference_pairs(
    labels: DataFrame, max_per_label: int = 5_000, min_pairs_per_doc: int = 4
) -> DataFrame:
    """Build `better_id, worse_id` pairs of a positive (`quality` 1) and a negative (`quality` 0) document.

    Up to `max_per_label` documents per class are sampled by id hash. Each appears in at least
    `min_pairs_per_doc` pairs.
    """

    def sample_ids(quality: int) -> np.ndarray:
        ids = labels.filter(
            (F.col("quality") == quality) & F.col("doc_id").isNotNull()
        ).select("doc_id")
        return np.sort(
            ids.orderBy(F.xxhash64("doc_id"))
            .limit(max_per_label)
            .toArrow()["doc_id"]
            .to_numpy()
        )

    positives = sample_ids(1)
    negatives = sample_ids(0)
    n_pairs = (
        min_pairs_per_doc * max(len(positives), len(negatives))
        if len(positives) and len(negatives)
        else 0
    )
    shuffled_negatives = np.random.default_rng(0).permutation(
        np.resize(negatives, n_pairs)
    )
    pairs = zip(np.resize(positives, n_pairs).tolist(), shuffled_negatives.tolist())
    return create_literal_df(
        labels.sparkSession, pairs, "better_id bigint, worse_id bigint"
    )


def fit_ranker(docs: DataFrame, pairs: DataFrame, max_pairs: int = 20_000) -> Ranker:
    """Fit a `Ranker` on up to `max_pairs` of the `better_id, worse_id` pairs, sampled by hash.

    Pairs that reference a missing document are skipped. If no pairs remain, every text gets strength 0.
    """
    ordered_pairs = (
        pairs.select("better_id", "worse_id")
        .dropna()
        .orderBy(F.xxhash64("better_id", "worse_id"))
    )
    sampled_pairs = sorted(ordered_pairs.limit(max_pairs).collect())
    ids = create_literal_df(
        docs.sparkSession,
        zip({doc_id for pair in sampled_pairs for doc_id in pair}),
        "doc_id bigint",
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left_semi")
    features_df = texts.mapInArrow(
        _extract_features, "doc_id bigint, features array<double>"
    )
    feature_table = (
        features_df.groupBy("doc_id")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    index_by_id = {
        doc_id: i for i, doc_id in enumerate(feature_table["doc_id"].to_pylist())
    }
    index_pairs = [
        (index_by_id[better], index_by_id[worse])
        for better, worse in sampled_pairs
        if better in index_by_id and worse in index_by_id
    ]
    if not index_pairs:
        return Ranker()

    features = np.stack(feature_table["features"].to_numpy()).T
    knots = tuple(
        np.unique(np.quantile(feature, _KNOT_QUANTILES)) for feature in features
    )
    basis = np.column_stack(
        [
            np.interp(x, xp, one_hot)
            for x, xp in zip(features, knots)
            for one_hot in np.eye(len(xp))
        ]
    )
    better_idx, worse_idx = np.array(index_pairs).T
    weights = _minimise_pairwise_loss(basis[better_idx] - basis[worse_idx])
    return Ranker(
        knots, tuple(np.split(weights, np.cumsum([len(xp) for xp in knots[:-1]])))
    )


def _compute_threshold(
    strengths: DataFrame, labels: DataFrame, reject_share: float | None
) -> float:
    """Estimate the `reject_share` quantile of all document strengths from a fine-grained histogram.

    If `reject_share` is None, use the quantile that minimises the misclassification cost on the
    labelled documents, with class costs derived from `PASS_THRESHOLD`.
    """
    doc_labels = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    histogram = (
        strengths.join(doc_labels, "doc_id", "left")
        .groupBy(F.floor(F.col("strength") * _BINS_PER_UNIT))
        .agg(
            F.count("*"),
            F.count_if(F.col("quality") == 1),
            F.count_if(F.col("quality") == 0),
        )
    )
    bins, *counts = np.array(sorted(histogram.collect()) or [(0, 0, 0, 0)]).T
    cum_total, cum_positives, cum_negatives = (
        np.concatenate([[0], np.cumsum(count)]) for count in counts
    )
    thresholds = (
        np.concatenate([bins[:1] - 1, (bins[:-1] + 1 + bins[1:]) / 2, bins[-1:] + 1])
        / _BINS_PER_UNIT
    )
    if reject_share is None:
        costs = (1 - PASS_THRESHOLD) * cum_positives - PASS_THRESHOLD * cum_negatives
        min_cost_idx = np.flatnonzero(costs == costs.min())
        widest_gap_idx = np.diff(bins, prepend=bins[0], append=bins[-1])[
            min_cost_idx
        ].argmax()
        reject_share = cum_total[min_cost_idx[widest_gap_idx]] / max(cum_total[-1], 1)
    return float(thresholds[np.abs(cum_total - reject_share * cum_total[-1]).argmin()])


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_per_label: int = 5_000,
) -> DataFrame:
    """Return each document's `strength`, a `score` in [0, 1], and `predicted` (1 if `score >= PASS_THRESHOLD`).

    `labels` has columns `doc_id` and `quality`. The ranker is trained on up to `max_per_label` documents
    per class, using only their text. The decision threshold is a quantile of all document strengths:
    `reject_share`, or by default the quantile that best fits the labels. The score is the sigmoid of
    the strength, shifted so that the decision threshold maps to `PASS_THRESHOLD`.

    The output has one row per input row, including null and duplicate ids, and identical texts get the
    same score. Null texts are scored as empty strings. Labels that contain a null or have no matching
    document are ignored. If either class is missing, every document passes. Empty input returns no rows.
    """
    labels = labels.select("doc_id", "quality")
    pairs = build_preference_pairs(
        scratch_table(labels.join(docs.select("doc_id"), "doc_id", "left_semi")),
        max_per_label,
    )
    n_pairs = pairs.count()
    with small_batches(docs.sparkSession):
        strengths = scratch_table(fit_ranker(docs, pairs, n_pairs).strengths(docs))
    threshold = _compute_threshold(strengths, labels, reject_share if n_pairs else 0.0)
    log_odds = (
        F.col("strength") - threshold + math.log(PASS_THRESHOLD / (1 - PASS_THRESHOLD))
    )
    scored = strengths.withColumn("score", 1 / (1 + F.exp(-log_odds)))
    return scored.withColumn(
        "predicted", (F.col("score") >= PASS_THRESHOLD).cast("int")
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, reject_share: float | None = None
) -> DataFrame:
    """Drop the rows that `score_quality` rejects, along with any rows that share their id (including a null id)."""
    return exclude_doc_ids(
        docs, score_quality(docs, labels, reject_share).filter(F.col("predicted") == 0)
    )
