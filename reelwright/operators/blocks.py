"""NumPy arithmetic on one bounded block of vectors, as it runs inside a task.

In a frame, a vector has a keyword part (`term_ids`, `weights`), a dense part (`embedding`)
or both. In place of `embedding` it may have `word_ids` and `word_counts`, which take a small
part of the space, and from which an `Embed` function works out the dense part inside the task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from reelwright.functions.numbers import RANK_SCALE

VECTOR_COLUMNS = ("term_ids", "weights", "embedding", "word_ids", "word_counts")

EmbedFn = Callable[[pa.Array, pa.Array], np.ndarray]

# Adding up one matching pair of a term costs about as much as this many cells of a matrix product.
_CELLS_PER_PAIR = 256
_QUERY_BATCH_SIZE = 128


def to_matrix(lists: pa.Array) -> np.ndarray:
    """A non-empty column of equally long lists as a matrix of doubles."""
    return (
        lists.flatten()
        .to_numpy()
        .astype(np.float64, copy=False)
        .reshape(len(lists), -1)
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of lists."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def safe_reciprocal(values: np.ndarray) -> np.ndarray:
    """1 / values, with 0 for 0, so that zero vectors stay zero when scaled."""
    return np.divide(1.0, values, out=np.zeros(values.shape), where=values != 0)


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """The Euclidean length of each row."""
    return np.sqrt(np.einsum("ij,ij->i", matrix, matrix))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Each row scaled to length 1."""
    return matrix * safe_reciprocal(row_norms(matrix))[:, None]


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes of several ranges, one after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


@dataclass(frozen=True)
class VectorBlock:
    """Row n has the keyword entries from `offsets[n]` up to `offsets[n + 1]`, and row n of `dense`."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    dense: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, embed: EmbedFn | None = None) -> VectorBlock:
        """The vectors in a batch of rows."""
        names = batch.schema.names
        if "word_ids" in names:
            dense = embed(batch["word_ids"], batch["word_counts"])
        else:
            dense = (
                to_matrix(batch["embedding"])
                if "embedding" in names
                else np.zeros((len(batch), 0))
            )
        if "term_ids" not in names:
            return cls(
                np.zeros(len(batch) + 1, int), np.zeros(0, int), np.zeros(0), dense
            )
        offsets = batch["term_ids"].offsets.to_numpy()
        terms = batch["term_ids"].flatten().to_numpy()
        return cls(
            offsets - offsets[0],
            terms.astype(int),
            batch["weights"].flatten().to_numpy(),
            dense,
        )

    def __len__(self) -> int:
        return len(self.dense)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row of each keyword entry."""
        return np.repeat(np.arange(len(self)), self.offsets[1:] - self.offsets[:-1])

    @cached_property
    def by_term(self) -> np.ndarray:
        """The keyword entries in term order."""
        return np.argsort(
            self.terms.astype(np.min_scalar_type(self.terms.max(initial=0))),
            kind="stable",
        )

    def take(self, rows: np.ndarray) -> VectorBlock:
        """The given rows, in the given order."""
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        entries = _concat_ranges(self.offsets[rows], lengths)
        return VectorBlock(
            np.append(0, lengths.cumsum()),
            self.terms[entries],
            self.weights[entries],
            self.dense[rows],
        )

    def fused(self, lexical_weight: float) -> VectorBlock:
        """`lexical_weight` × keywords followed by the rest × embedding, scaled to length 1."""
        weights = self.weights * lexical_weight
        dense = self.dense * (1 - lexical_weight)
        squares = (
            np.bincount(self.owners, weights**2, len(self)) + row_norms(dense) ** 2
        )
        scale = safe_reciprocal(np.sqrt(squares))
        dense *= scale[:, None]
        return VectorBlock(
            self.offsets, self.terms, weights * scale[self.owners], dense
        )

    def dot(self, other: VectorBlock) -> np.ndarray:
        """All dot products. Terms that many rows share go through a matrix product; the rest are added singly."""
        size = 1 + max(self.terms.max(initial=0), other.terms.max(initial=0))
        theirs = np.bincount(other.terms, minlength=size)
        is_common = (
            np.bincount(self.terms, minlength=size) * theirs
            > len(self) * len(other) // _CELLS_PER_PAIR
        )
        scores = self._keyword_matrix(is_common) @ other._keyword_matrix(is_common).T
        if self.dense.size:
            scores += self.dense @ other.dense.T

        partners = np.where(is_common, 0, theirs)[self.terms]
        if partners.any():
            matches = other.by_term[
                _concat_ranges((theirs.cumsum() - theirs)[self.terms], partners)
            ]
            cells = (
                np.repeat(self.owners * len(other), partners) + other.owners[matches]
            )
            np.add.at(
                scores.reshape(-1),
                cells,
                np.repeat(self.weights, partners) * other.weights[matches],
            )
        return scores

    def _keyword_matrix(self, is_kept: np.ndarray) -> np.ndarray:
        columns = is_kept.cumsum()
        entries = np.flatnonzero(is_kept[self.terms])
        matrix = np.zeros((len(self), columns[-1]))
        matrix[self.owners[entries], columns[self.terms[entries]] - 1] = self.weights[
            entries
        ]
        return matrix


def top_k_in_block(
    queries: VectorBlock, items: VectorBlock, k: int, positive: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, item row, score) of each query's `k` best items; the earlier item wins a tie."""
    best = np.zeros((len(queries), min(k, len(items))), int)
    best_scores = np.zeros(best.shape)
    for first in range(0, len(queries), _QUERY_BATCH_SIZE):
        rows = np.arange(first, min(first + _QUERY_BATCH_SIZE, len(queries)))
        scores = (queries if len(rows) == len(queries) else queries.take(rows)).dot(
            items
        )
        standing = scores * RANK_SCALE
        standing += 0.5
        np.floor(standing, out=standing)
        if positive and scores.min() <= 0:
            standing -= scores <= 0
        for place in range(best.shape[1]):
            best[rows, place] = winners = standing.argmax(axis=1)
            standing[rows - first, winners] = -np.inf
        best_scores[rows] = np.take_along_axis(scores, best[rows], axis=1)
    is_kept = best_scores > (0 if positive else -np.inf)
    return is_kept.nonzero()[0], best[is_kept], best_scores[is_kept]


def merge_top_k(
    rows: np.ndarray, columns: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the joined results of `best_in_block`, each query's `k` best; the earlier entry wins a tie."""
    order = np.lexsort((-np.floor(scores * RANK_SCALE + 0.5), rows))
    places = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
    kept = order[places < k]
    return rows[kept], columns[kept], scores[kept]
