"""Locality-sensitive hashing (LSH) for edit distance between word sequences.

The CGK embedding (Chakraborty, Goldenberg and Koucký, STOC 2016) is a random walk over a sequence. Each
step emits the current word, and a random bit derived from that word and the step decides whether to advance.
Two walks quickly resynchronize after an edit, so a small edit distance maps to a small Hamming distance,
and keys built from a few sampled steps are likely to collide.
"""

from __future__ import annotations

import random
from functools import cache

import numpy as np

from reelwright.llm.words import mix64

_KEYS_PER_WALK = 6
_STEPS_PER_KEY = 5
_NUM_TRIALS = 1000
_MAX_WALKS = 512
_WALK_BATCH_SIZE = 4096


class WalkHasher:
    """LSH for windows of `size` word fingerprints. Samples several keys from each independent CGK embedding."""

    def __init__(self, size: int, n_walks: int):
        rng = np.random.default_rng(size)
        n_steps = size * 3 // 2
        self.size, self.walks = size, n_walks
        self._coins = (
            rng.integers(2**64, size=(n_steps, n_walks, 1), dtype=np.uint64) | 1
        )
        self._sampled = rng.integers(
            n_steps, size=(n_walks, _KEYS_PER_WALK, _STEPS_PER_KEY)
        )
        self._factors = (
            rng.integers(2**64, size=(*self._sampled.shape, 1), dtype=np.uint64) | 1
        )

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return CGK embeddings with shape (steps, walks, windows). Walks emit 0 padding past the end of a window."""
        words = np.zeros((len(windows), self.size + 1), np.uint64)
        words[:, :-1] = windows[:, : self.size]
        positions = np.tile(np.arange(len(windows)) * (self.size + 1), (self.walks, 1))
        embeddings = np.empty((len(self._coins), *positions.shape), np.uint64)
        for step, multipliers in enumerate(self._coins):
            embeddings[step] = words.take(positions)
            positions += (embeddings[step] * multipliers).view(np.int64) < 0
        return embeddings

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return a row of LSH keys per window. Identical windows share all keys; similar ones very likely share one."""
        walk_indices = np.arange(self.walks)[:, None, None]
        keys = []
        for batch in np.array_split(
            windows, len(windows) * self.walks // _WALK_BATCH_SIZE + 1
        ):
            sampled = self.embed(batch)[self._sampled, walk_indices]
            keys.append(
                (sampled * self._factors)
                .sum(axis=2)
                .reshape(self.walks * _KEYS_PER_WALK, -1)
                .T
            )
        return mix64(np.concatenate(keys))


class ExactHasher:
    """Hashes each window of `size` word fingerprints to a single key, for exact matching."""

    def __init__(self, size: int):
        self.size = size
        self._factors = (
            np.random.default_rng(size).integers(2**64, size=size, dtype=np.uint64) | 1
        )

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return a single-key row per window. Identical windows have the same key."""
        return mix64(
            (windows[:, : self.size] * self._factors).sum(axis=1, keepdims=True)
        )


def _apply_random_edits(
    words: list[int], size: int, edits: int, rng: random.Random
) -> list[int]:
    words = words.copy()
    for position in sorted(rng.sample(range(size), min(edits, size)), reverse=True):
        new_word = [rng.getrandbits(64)]
        n_removed, inserted = rng.choice([(0, new_word), (1, []), (1, new_word)])
        words[position : position + n_removed] = inserted
    return words


@cache
def calibrated(size: int, length: int, edits: int, recall: float) -> WalkHasher:
    """Return a hasher with enough walks to reach `recall` on sequences of `length` words with `edits` random edits.

    Keys cover only the first `size` words, so calibration simulates the worst case, with all edits in that prefix.
    """
    rng = random.Random(length)
    sequences = np.random.default_rng(length).integers(
        1, 2**64, size=(_NUM_TRIALS, length), dtype=np.uint64
    )
    edited = np.array(
        [
            (_apply_random_edits(seq, size, edits, rng) + [0] * edits)[:size]
            for seq in sequences.tolist()
        ],
        np.uint64,
    )
    n_walks = 1
    while n_walks <= _MAX_WALKS:
        hasher = WalkHasher(size, n_walks)
        if (hasher.keys(sequences) == hasher.keys(edited)).any(axis=1).mean() >= recall:
            return hasher
        n_walks += n_walks // 2 + 1
    raise ValueError(
        f"{_MAX_WALKS} walks don't reach a recall of {recall} at {edits} edits in {length} words"
    )
