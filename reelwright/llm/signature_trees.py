"""A signature tree for set-similarity self-joins over a small collection of sets within a single task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

_FAN_OUT = 4
_BITS_PER_TOKEN = 16
_MAX_BATCH_PAIRS = 2048
_MAX_BATCH_BYTES = 2**22


class _TreeLevel(NamedTuple):
    """Per-node statistics: the OR of its sets' bitmaps, the maximum bit collisions in any set, and the set size range."""

    bitmaps: np.ndarray
    hidden: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> _TreeLevel:
        starts = np.arange(0, len(self.hidden), _FAN_OUT)
        reducers = (np.bitwise_or, np.maximum, np.minimum, np.maximum)
        return _TreeLevel(
            *(
                reducer.reduceat(values, starts)
                for reducer, values in zip(reducers, self)
            )
        )

    def most_overlap(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each node pair, return an upper bound on the overlap between any left set and any right set."""
        common_bits = np.bitwise_count(self.bitmaps[left] & self.bitmaps[right]).sum(
            axis=1, dtype=np.int64
        )
        bitmap_bound = common_bits + np.minimum(self.hidden[left], self.hidden[right])
        return np.minimum(
            bitmap_bound, np.minimum(self.largest[left], self.largest[right])
        )


def _is_similar(
    overlap: np.ndarray | int, size_sum: np.ndarray | int, threshold: Fraction
) -> np.ndarray | bool:
    return overlap * threshold.denominator >= threshold.numerator * (size_sum - overlap)


class SignatureTree:
    """A tree index over token sets, each a sorted array. Pruning works best when similar sets are adjacent in the input."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sets = sets
        sizes = np.array([len(tokens) for tokens in sets])
        _, codes, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        # A token that occurs in only one set cannot contribute to an overlap, so it needs no bit.
        is_shared = counts > 1
        shared_mask = is_shared[codes]
        set_ids = np.repeat(np.arange(len(sets)), sizes)[shared_mask]
        token_ids = np.cumsum(is_shared)[codes[shared_mask]]
        n_bits = 64 * (
            min(is_shared.sum(), _BITS_PER_TOKEN * len(codes) // len(sets)) // 64 + 1
        )
        bits = np.zeros((len(sets), n_bits), bool)
        bits[set_ids, token_ids % n_bits] = True
        bitmaps = np.packbits(bits, axis=1).view(np.uint64)
        collisions = np.bincount(set_ids, minlength=len(sets)) - np.bitwise_count(
            bitmaps
        ).sum(axis=1, dtype=np.int64)
        self.levels = [_TreeLevel(bitmaps, collisions, sizes, sizes)]
        while len(self.levels[-1].hidden) > 1:
            self.levels.append(self.levels[-1].parents())

    def connect(self, labels: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Merge the component `labels` of similar sets, keeping the smaller label. Each merge prunes the remaining search."""
        labels = labels.copy()
        for i, j in self.similar_pairs(labels, threshold):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels[labels == max_label] = min_label
        return labels

    def similar_pairs(
        self, labels: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, int]]:
        """Yield index pairs of sets that have different `labels` and a Jaccard similarity of at least `threshold`.

        Runs a depth-first self-join of the tree. A node pair is pruned if its overlap upper bound
        is too small, or if all its sets have the same label.
        """
        root = np.zeros(1, np.int64)
        stack = [(len(self.levels) - 1, root, root)]
        while stack:
            height, left, right = stack.pop()
            level = self.levels[height]
            starts = np.arange(0, len(labels), _FAN_OUT**height)
            min_labels = np.minimum.reduceat(labels, starts)
            max_labels = np.maximum.reduceat(labels, starts)
            labels_differ = (min_labels[left] != max_labels[right]) | (
                max_labels[left] != min_labels[right]
            )
            left = left[labels_differ]
            right = right[labels_differ]
            min_size_sum = level.smallest[left] + level.smallest[right]
            is_candidate = _is_similar(
                level.most_overlap(left, right), min_size_sum, threshold
            )
            if height:
                stack += self._children(height, left[is_candidate], right[is_candidate])
                continue
            for i, j in zip(left[is_candidate].tolist(), right[is_candidate].tolist()):
                if labels[i] != labels[j] and self._are_similar(i, j, threshold):
                    yield i, j

    def _children(
        self, height: int, left: np.ndarray, right: np.ndarray
    ) -> list[tuple[int, np.ndarray, np.ndarray]]:
        bitmaps = self.levels[height - 1].bitmaps
        left_offsets, right_offsets = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
        left, right = (
            left[:, None] * _FAN_OUT + left_offsets,
            right[:, None] * _FAN_OUT + right_offsets,
        )
        is_valid = (left <= right) & (right < len(bitmaps))
        left, right = left[is_valid], right[is_valid]
        batch_size = min(_MAX_BATCH_PAIRS, _MAX_BATCH_BYTES // bitmaps[0].nbytes + 1)
        return [
            (height - 1, left[i : i + batch_size], right[i : i + batch_size])
            for i in range(0, len(left), batch_size)
        ]

    def _are_similar(self, i: int, j: int, threshold: Fraction) -> bool:
        left_set, right_set = self.sets[i], self.sets[j]
        return _is_similar(
            len(np.intersect1d(left_set, right_set, assume_unique=True)),
            len(left_set) + len(right_set),
            threshold,
        )
