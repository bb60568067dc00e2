"""Word shingle sets and a global rarest-first shingle ordering."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelwright.llm.words import (
    LOWERCASE_TABLE,
    RollingHash,
    WordBatch,
    sizes_to_offsets,
    concat_ranges,
    slices,
)

_NUM_COUNTERS = 2**19
_NUM_PARTS = 256
_HASH_BITS = 52
_WORD_LEVEL_BITS = 7
_SHINGLE_LEVEL_BITS = 5


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]


def _counter_index(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_NUM_COUNTERS - 1)


class Shingles:
    """Hashes of all `width`-word shingles, after ASCII lowercasing. A shorter, non-empty text is a single shingle."""

    def __init__(self, texts: pa.Array, width: int):
        words = WordBatch(texts, LOWERCASE_TABLE)
        shingle_counts = np.maximum(words.counts - width + 1, words.counts > 0)
        self.word_hashes = words.fingerprints()
        self.offsets = sizes_to_offsets(shingle_counts)
        self.firsts = concat_ranges(words.offsets[:-1], shingle_counts)
        self.stops = self.firsts + np.repeat(
            np.minimum(words.counts, width), shingle_counts
        )
        self.hashes = RollingHash(self.word_hashes).between(self.firsts, self.stops)

    def sets(self, values: np.ndarray) -> list[np.ndarray]:
        """Given one value per shingle, return each text's distinct values in ascending order."""
        return [
            _distinct(values[start:stop])
            for start, stop in pairwise(self.offsets.tolist())
        ]


def _count(width: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, _NUM_COUNTERS), np.int64)
    for batch in slices(batches):
        shingles = Shingles(batch["text"], width)
        np.add.at(counts[0], _counter_index(shingles.word_hashes), 1)
        np.add.at(counts[1], _counter_index(shingles.hashes), 1)
    if counts.any():
        parts = [
            part.tobytes() for part in counts.astype(np.uint32).reshape(_NUM_PARTS, -1)
        ]
        yield pa.record_batch({"part": np.arange(_NUM_PARTS), "counts": parts})


def _sum_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(np.int64)
    for batch in batches:
        for row in batch.to_pylist():
            totals[row["part"]] += np.frombuffer(row["counts"], np.uint32).astype(
                np.int64
            )
    if totals:
        yield pa.record_batch(
            {
                "part": list(totals),
                "counts": [total.tobytes() for total in totals.values()],
            }
        )


@dataclass(frozen=True)
class RarityOrder:
    """Orders shingles by estimated corpus frequency, rarest first, and then by the frequency of their words.

    The order affects only the number of comparisons, not which pairs match, so a fixed-size sketch is sufficient.
    """

    word_levels: np.ndarray
    shingle_levels: np.ndarray

    @classmethod
    def measure(cls, docs: DataFrame, width: int) -> RarityOrder:
        """Build the ordering from word and shingle frequencies in `docs`, estimated with hashed counters."""
        schema = "part bigint, counts binary"
        partial_counts = docs.select("text").mapInArrow(partial(_count, width), schema)
        total_counts = partial_counts.repartition("part").mapInArrow(
            _sum_counts, schema
        )
        counts = np.zeros((_NUM_PARTS, 2 * _NUM_COUNTERS // _NUM_PARTS), np.int64)
        for part, total in total_counts.collect():
            counts[part] = np.frombuffer(total, np.int64)

        def to_log_levels(counters: np.ndarray, noise_quantile: float) -> np.ndarray:
            return np.log2(
                1 + np.maximum(counters - np.quantile(counters, noise_quantile), 0)
            ).astype(np.uint8)

        word_counts, shingle_counts = counts.reshape(2, _NUM_COUNTERS)
        return cls(
            to_log_levels(word_counts, 0.25), to_log_levels(shingle_counts, 0.75)
        )

    def tokens(self, shingles: Shingles) -> np.ndarray:
        """Encode each shingle as an integer token that identifies it and sorts in rarity order."""
        prefix_sums = sizes_to_offsets(
            self.word_levels[_counter_index(shingles.word_hashes)]
        )
        word_level_sum = np.minimum(
            prefix_sums[shingles.stops] - prefix_sums[shingles.firsts],
            2**_WORD_LEVEL_BITS - 1,
        )
        shingle_level = np.minimum(
            self.shingle_levels[_counter_index(shingles.hashes)],
            2**_SHINGLE_LEVEL_BITS - 1,
        )
        rank = shingle_level.astype(
            np.uint64
        ) << _WORD_LEVEL_BITS | word_level_sum.view(np.uint64)
        return rank << _HASH_BITS | shingles.hashes >> (64 - _HASH_BITS)
