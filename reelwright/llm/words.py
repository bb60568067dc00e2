"""Vectorized word splitting and 64-bit fingerprinting of Arrow batches, avoiding a Python object per word."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwright.llm.memory import release_freed_memory

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def _make_translation_table(separators: str, lower_case: bool = False) -> bytes:
    uppercase = string.ascii_uppercase if lower_case else ""
    return bytes.maketrans(
        (separators + uppercase).encode(),
        (" " * len(separators) + uppercase.lower()).encode(),
    )


# Byte translation tables that map every word separator to a space.
KEEP_CASE_TABLE = _make_translation_table(string.whitespace)
LOWERCASE_TABLE = _make_translation_table(string.whitespace, lower_case=True)
STRIP_PUNCTUATION_TABLE = _make_translation_table(
    string.whitespace + string.punctuation
)

_SLICE_BYTES = 2**20
_RUNS_PER_BLOCK = 2**15
_LOAD_BYTES = 8
_MAX_LOADED_BYTES = 32
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * n) - 1 for n in range(_LOAD_BYTES + 1)], np.uint64
)
_HASH_BASE = 0x9E3779B97F4A7C15


def split_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Split a text column into an array of words. Null text produces an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `max_bytes` of text, to bound a task's working memory.

    Freed memory is released to the operating system after the last slice.
    """
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
        )
        for first, stop in pairwise([*starts, len(sizes)]):
            yield batch.slice(first, stop - first)
    release_freed_memory()


def flatten_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts, and the `len(texts) + 1` offsets that delimit them."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def take_runs(
    values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, runs: np.ndarray
) -> np.ndarray:
    """Gather and concatenate the runs indexed by `runs`. Run i is the `sizes[i]` values starting at `starts[i]`."""
    # Gather in blocks, because the index arrays need several times as much memory as the values.
    blocks = np.split(runs, range(_RUNS_PER_BLOCK, len(runs), _RUNS_PER_BLOCK))
    return np.concatenate(
        [
            values.take(concat_ranges(starts.take(block), sizes.take(block)))
            for block in blocks
        ]
    )


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Group 64-bit `values` into lists of the given `sizes`, which Spark reads as array<bigint>."""
    return pa.ListArray.from_arrays(
        sizes_to_offsets(sizes).astype(np.int32), values.view(np.int64)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class WordBatch:
    """The words of a batch of texts, indexed consecutively. Text i has words [`offsets[i]`, `offsets[i + 1]`)."""

    def __init__(self, texts: pa.Array, translation_table: bytes = KEEP_CASE_TABLE):
        # Padding separates the texts and keeps 8-byte loads in bounds when they read past the end of a word.
        padded = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " " * _LOAD_BYTES
        )
        data, text_offsets = flatten_utf8(padded)
        self.data = data.tobytes().translate(translation_table)
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(self.data, np.uint8) != ord(" "), prepend=False)
        )
        self.starts = boundaries[::2]
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.offsets = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.offsets)

    def passage(self, first: int, stop: int) -> bytes:
        """Return the bytes of words [`first`, `stop`), separated by one or more spaces."""
        return self.data[
            self.starts[first] : self.starts[stop - 1] + self.lengths[stop - 1]
        ]

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each of the given words."""
        return np.searchsorted(self.offsets, word_indices, side="right") - 1

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each word, processing eight bytes at a time."""
        uint64_view = np.ndarray(
            len(self.data) - _LOAD_BYTES + 1, "<u8", self.data, strides=(1,)
        )

        def load_chunk(indices: np.ndarray | slice, offset: int) -> np.ndarray:
            return (
                uint64_view[self.starts[indices] + offset]
                & _LOW_BYTE_MASKS[
                    np.minimum(self.lengths[indices] - offset, _LOAD_BYTES)
                ]
            )

        hashes = mix64(
            load_chunk(slice(None), 0)
            ^ (self.lengths.astype(np.uint64) * np.uint64(_HASH_BASE))
        )
        remaining = np.flatnonzero(self.lengths > _LOAD_BYTES)
        for offset in range(_LOAD_BYTES, _MAX_LOADED_BYTES, _LOAD_BYTES):
            hashes[remaining] = mix64(hashes[remaining] ^ load_chunk(remaining, offset))
            remaining = remaining[self.lengths[remaining] > offset + _LOAD_BYTES]
        digests = (
            blake2b(self.passage(index, index + 1), digest_size=8).digest()
            for index in remaining.tolist()
        )
        hashes[remaining] = np.frombuffer(b"".join(digests), "<u8")
        return hashes


class RollingHash:
    """Polynomial rolling hash that fingerprints any range of consecutive words in constant time."""

    def __init__(self, fingerprints: np.ndarray):
        powers, self._inverses = (
            np.full(len(fingerprints), factor, np.uint64).cumprod()
            for factor in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(fingerprints * powers)]
        )

    def between(
        self, starts: np.ndarray | slice, stops: np.ndarray | slice
    ) -> np.ndarray:
        """Return the fingerprint of each word range [`starts[i]`, `stops[i]`)."""
        return mix64((self._sums[stops] - self._sums[starts]) * self._inverses[starts])

    def sliding(self, width: int) -> np.ndarray:
        """Return the fingerprint of every `width`-word window, by start index. Windows may cross text boundaries."""
        return self.between(
            slice(0, max(len(self._sums) - width, 0)), slice(width, None)
        )
