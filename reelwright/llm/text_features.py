"""Language-agnostic text feature extraction."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from reelwright.llm.words import (
    LOWERCASE_TABLE,
    RollingHash,
    WordBatch,
    flatten_utf8,
    concat_ranges,
)

# Two implicit character classes follow these: all other ASCII, and non-ASCII.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".",
    ",;:",
    "!?",
    "\"'()-",
)
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES)
            if chr(byte) in chars
        ),
        len(_CHAR_CLASSES) + byte // 128,
    )
    for byte in range(256)
)
_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 20
_PHRASE_WORDS = 5
_TEXT_INDEX_BITS = 24


def _repetition_stats(
    text_indices: np.ndarray, hashes: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of distinct hashes and the count of its most frequent hash."""
    keys = np.sort(
        text_indices.astype(np.uint64) << (64 - _TEXT_INDEX_BITS)
        | hashes >> _TEXT_INDEX_BITS
    )
    group_starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    group_text_indices = text_indices[group_starts]
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(
        max_counts, group_text_indices, np.diff(group_starts, append=len(keys))
    )
    return np.bincount(group_text_indices, minlength=n_texts), max_counts


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature row per text: character class ratios, log word count, word length and repetition metrics."""
    n_texts = len(texts)
    n_classes = len(_CHAR_CLASSES) + 2
    row_indices = np.arange(n_texts)
    data, offsets = flatten_utf8(texts)
    class_ids = np.frombuffer(data.tobytes().translate(_BYTE_TO_CHAR_CLASS), np.uint8)
    class_counts = np.bincount(
        np.repeat(row_indices * n_classes, np.diff(offsets)) + class_ids,
        minlength=n_texts * n_classes,
    )

    words = WordBatch(texts, LOWERCASE_TABLE)
    hashes = words.fingerprints()
    text_indices = np.repeat(row_indices, words.counts)
    n_words = np.maximum(words.counts, 1)
    n_distinct_words, top_word_count = _repetition_stats(text_indices, hashes, n_texts)
    n_ngrams = np.maximum(words.counts - _PHRASE_WORDS + 1, 0)
    ngram_hashes = RollingHash(hashes).sliding(_PHRASE_WORDS)[
        concat_ranges(words.offsets[:-1], n_ngrams)
    ]
    n_distinct_ngrams, _ = _repetition_stats(
        np.repeat(row_indices, n_ngrams), ngram_hashes, n_texts
    )
    repeats_previous = (hashes == np.roll(hashes, 1)) & (
        np.diff(text_indices, prepend=-1) == 0
    )
    word_features = (
        words.lengths,
        words.lengths <= _SHORT_WORD_BYTES,
        words.lengths >= _LONG_WORD_BYTES,
        repeats_previous,
    )

    return np.column_stack(
        [
            class_counts.reshape(n_texts, n_classes)
            / np.maximum(np.diff(offsets), 1)[:, None],
            np.log1p(words.counts),
            *(
                np.bincount(text_indices, values, n_texts) / n_words
                for values in word_features
            ),
            np.log1p(n_distinct_words) / np.log1p(n_words),
            top_word_count / n_words,
            (n_ngrams - n_distinct_ngrams) / np.maximum(n_ngrams, 1),
        ]
    )
