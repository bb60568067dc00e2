"""Fuzzy benchmark decontamination: generate candidates with CGK LSH keys and verify them by edit distance."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.llm.cgk import ExactHasher, WalkHasher, calibrated
from reelwright.llm.frames import exclude_doc_ids
from reelwright.llm.memory import small_batches
from reelwright.llm.sieve import BloomFilter
from reelwright.llm.words import (
    STRIP_PUNCTUATION_TABLE,
    RollingHash,
    WordBatch,
    to_list_array,
    concat_ranges,
    slices,
)
from reelwright.operators.joins import lookup_join, broadcast_or_salted_join
from reelwright.runtime import scratch_table

MAX_PASSAGE_WORDS = 64

_WIDE_PUNCTUATION = r"[\x{a0}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{303f}]"
_FULL_WIDTH_PUNCTUATION = (
    r"[\x{30fb}\x{ff01}-\x{ff0f}\x{ff1a}-\x{ff20}\x{ff3b}-\x{ff40}\x{ff5b}-\x{ff65}]"
)
_UNSPACED_SCRIPTS = r"[\p{Han}\x{3040}-\x{30ff}\x{ff66}-\x{ff9f}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
_NGRAM_SIZE = 3
_WINDOW_BATCH_SIZE = 4096
_PASSAGES_SCHEMA = "item_id bigint, item_words array<bigint>"
_HASHED_PASSAGES_SCHEMA = "passage bigint, keys array<bigint>, grams array<bigint>"
_WINDOWS_SCHEMA = "doc_id bigint, start bigint, words array<bigint>, keys array<bigint>"


class _WindowConfig(NamedTuple):
    """Sliding-window search parameters for passages of similar length.

    A match spans `shortest` to `longest` words and shares at least `min_grams` n-grams with its passage.
    """

    hasher: WalkHasher | ExactHasher
    shortest: int
    longest: int
    min_grams: int


def _words(texts: pa.Array) -> WordBatch:
    """Tokenize into lowercase words without punctuation. In scripts without spaces, each character is a word."""
    boundary_pattern = (
        f"{_WIDE_PUNCTUATION}|{_FULL_WIDTH_PUNCTUATION}|({_UNSPACED_SCRIPTS})"
    )
    return WordBatch(
        pc.replace_substring_regex(pc.utf8_lower(texts), boundary_pattern, r" \1 "),
        STRIP_PUNCTUATION_TABLE,
    )


def _window_size(length: int) -> int:
    """Round a passage length down to its two most significant bits, to limit the number of window sizes."""
    shift = max(length.bit_length() - 2, 0)
    return length >> shift << shift


def _split_into_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the word fingerprints of each item, splitting long items evenly into multiple passages."""
    for batch in slices(batches):
        words = _words(batch["text"])
        n_parts = -(-words.counts // MAX_PASSAGE_WORDS)
        item_idx, part_idx = np.repeat(np.arange(len(batch)), n_parts), concat_ranges(
            np.zeros_like(n_parts), n_parts
        )
        starts, stops = (
            words.offsets[item_idx] + i * words.counts[item_idx] // n_parts[item_idx]
            for i in (part_idx, part_idx + 1)
        )
        passages = to_list_array(
            words.fingerprints()[concat_ranges(starts, stops - starts)], stops - starts
        )
        yield pa.record_batch(
            {"item_id": batch["item_id"].take(item_idx), "item_words": passages}
        )


def _build_window_configs(passages: DataFrame, recall: float) -> list[_WindowConfig]:
    configs = []
    length_edit_pairs = sorted(
        passages.select(F.size("item_words"), "max_edits").distinct().collect()
    )
    for size, group in groupby(length_edit_pairs, lambda pair: _window_size(pair[0])):
        lengths, edits = np.array(list(group)).T
        worst_case_idx = edits.argmax()
        length = int(lengths[worst_case_idx])
        max_edits = int(edits[worst_case_idx])
        hasher = (
            calibrated(size, length, max_edits, recall)
            if max_edits
            else ExactHasher(size)
        )
        min_grams = lengths + 1 - _NGRAM_SIZE * (edits + 1)
        configs.append(
            _WindowConfig(
                hasher,
                int(min(lengths - edits)),
                int(max(lengths + edits)),
                int(min(min_grams)),
            )
        )
    return configs


def _hash_passages(
    shapes: Sequence[_WindowConfig], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch["item_words"].flatten().to_numpy().view(np.uint64)
        lengths = batch["item_words"].value_lengths().to_numpy()
        starts = np.cumsum(lengths) - lengths
        ngram_hashes = RollingHash(words).sliding(_NGRAM_SIZE)
        for hasher, *_ in shapes:
            row_idx = np.flatnonzero(
                [_window_size(length) == hasher.size for length in lengths.tolist()]
            )
            keys = hasher.keys(words[starts[row_idx, None] + np.arange(hasher.size)])
            ngram_counts = np.maximum(lengths[row_idx] - _NGRAM_SIZE + 1, 0)
            yield pa.record_batch(
                {
                    "passage": batch["passage"].take(row_idx),
                    "keys": to_list_array(
                        keys.ravel(), np.full(len(row_idx), keys.shape[1])
                    ),
                    "grams": to_list_array(
                        ngram_hashes[concat_ranges(starts[row_idx], ngram_counts)],
                        ngram_counts,
                    ),
                }
            )


def _hash_windows(
    shapes: Sequence[_WindowConfig],
    known_grams: BloomFilter,
    known_keys: BloomFilter,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Hash sliding word windows of each size and yield those with a key in the benchmark's Bloom filter.

    An edit changes at most three of a passage's trigrams. A window with fewer than `min_grams`
    benchmark trigrams therefore can't match, and is pruned before embedding.
    """
    for batch in slices(batches):
        words = _words(batch["text"])
        n_words = words.offsets[-1]
        hashes = np.pad(words.fingerprints(), (0, 2 * MAX_PASSAGE_WORDS + _NGRAM_SIZE))
        ngram_hits = known_grams.passes(RollingHash(hashes).sliding(_NGRAM_SIZE))
        hit_prefix_sums = np.cumsum(ngram_hits, dtype=np.int32) - ngram_hits
        for hasher, min_length, max_length, min_grams in shapes:
            hit_counts = (
                hit_prefix_sums[max(max_length - _NGRAM_SIZE + 1, 0) :][:n_words]
                - hit_prefix_sums[:n_words]
            )
            candidates = np.flatnonzero(hit_counts >= min_grams)
            candidates = candidates[
                words.offsets[words.owners(candidates) + 1] - candidates >= min_length
            ]
            for offset in range(0, len(candidates), _WINDOW_BATCH_SIZE):
                starts = candidates[offset : offset + _WINDOW_BATCH_SIZE]
                doc_idx = words.owners(starts)
                positions = starts[:, None] + np.arange(max_length)
                in_bounds = positions < words.offsets[doc_idx + 1, None]
                windows = hashes[positions] * in_bounds
                keys = hasher.keys(windows)
                key_hits = known_keys.passes(keys)
                columns = {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": starts - words.offsets[doc_idx],
                    "words": to_list_array(windows[in_bounds], in_bounds.sum(axis=1)),
                    "keys": to_list_array(keys[key_hits], key_hits.sum(axis=1)),
                }
                yield pa.record_batch(columns).filter(key_hits.any(axis=1))


def _best_prefix_match(window: Column, passage: Column, max_edits: Column) -> Column:
    """Return `edits` and `length` of the window prefix closest to the passage, or null if none is within `max_edits`."""

    def encode_words(words: Column) -> Column:
        # Encode each word as one character so that the built-in Levenshtein gives word-level edit distance.
        return F.array_join(
            F.transform(
                words, lambda word: F.char(F.array_position(passage, word) + ord("0"))
            ),
            "",
        )

    def find_best_prefix(encoded_pair: Column) -> Column:
        def score_prefix(length: Column) -> Column:
            edits = F.call_function(
                "levenshtein",
                encoded_pair[0],
                F.substring(encoded_pair[1], 1, length),
                max_edits,
            )
            return F.struct(edits.alias("edits"), length.alias("length"))

        lengths = F.sequence(F.size(passage) - max_edits, F.size(passage) + max_edits)
        return F.array_min(
            F.filter(
                F.transform(lengths, score_prefix), lambda score: score["edits"] >= 0
            )
        )

    return F.transform(
        F.array(F.array(encode_words(passage), encode_words(window))), find_best_prefix
    )[0]


def _verified(places: DataFrame, hashed: DataFrame, passages: DataFrame) -> DataFrame:
    """Verify candidates by edit distance and return `matches` per matching window. Duplicate windows are verified once."""
    keys = (
        places.select("window", "keys")
        .dropDuplicates(["window"])
        .select("window", F.explode("keys").alias("key"))
    )
    collisions = lookup_join(
        keys, hashed.select("passage", F.explode("keys").alias("key")), "key", "window"
    )
    windows = places.groupBy("window").agg(
        F.first("words").alias("words"), F.count("*").alias("n_rows")
    )
    candidates = (
        collisions.select("window", "passage").distinct().join(windows, "window")
    )
    best_match = _best_prefix_match(
        F.col("words"), F.col("item_words"), F.col("max_edits")
    )
    scored = lookup_join(candidates, passages, "passage", "window").withColumn(
        "closest", best_match
    )
    match = F.when(
        F.col("closest").isNotNull(),
        F.struct("item_id", "closest.edits", "closest.length"),
    )
    return (
        scored.groupBy("window", "n_rows")
        .agg(F.collect_list(match).alias("matches"))
        .filter(F.size("matches") > 0)
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_share: float = 0.15,
    recall: float = 0.99,
    min_words: int = 8,
) -> DataFrame:
    """Return the best match of each benchmark item in each document as `doc_id, item_id, edits, start, end`.

    `benchmark` has the columns `item_id` and `text`. Matching ignores case and punctuation, and `start`
    and `end` are offsets into the normalized words. An item matches a span of a document if their
    word-level edit distance is at most `max_edit_share` of the item's length. Exact matches are always
    found, and the number of CGK walks is calibrated to reach `recall` on the most heavily edited ones.
    LSH keys cover at least the first two thirds of an item, so recall is measured with all edits in that prefix.
    Every match is verified in full. Items longer than `MAX_PASSAGE_WORDS` are split into passages, any
    of which can match. Items shorter than `min_words` must match exactly, as fuzzy matching would give
    false positives. In scripts written without spaces, each character is a word.

    Null and empty texts never match. Null ids are reported as null, and rows with the same id are
    aggregated together. Ties go to the earliest match. Empty input yields no rows.
    """
    raw_passages = (
        benchmark.select("item_id", "text")
        .mapInArrow(_split_into_passages, _PASSAGES_SCHEMA)
        .distinct()
    )
    n_words = F.size("item_words")
    max_edits = (
        F.when(n_words >= min_words, F.floor(n_words * max_edit_share))
        .otherwise(0)
        .cast("int")
    )
    passages = scratch_table(
        raw_passages.withColumns(
            {"passage": F.xxhash64("item_id", "item_words"), "max_edits": max_edits}
        )
    )
    configs = _build_window_configs(passages, recall)
    hashed_passages = scratch_table(
        passages.mapInArrow(partial(_hash_passages, configs), _HASHED_PASSAGES_SCHEMA)
    )
    scan_fn = partial(
        _hash_windows,
        configs,
        BloomFilter.of(hashed_passages, "grams"),
        BloomFilter.of(hashed_passages, "keys"),
    )
    scanned = docs.select("doc_id", "text").mapInArrow(scan_fn, _WINDOWS_SCHEMA)
    with small_batches(docs.sparkSession):
        candidate_windows = scratch_table(
            scanned.withColumn("window", F.xxhash64("words", "keys"))
        )

    verified = scratch_table(_verified(candidate_windows, hashed_passages, passages))
    matches = broadcast_or_salted_join(
        candidate_windows, verified, "window", "doc_id"
    ).select("doc_id", "start", F.inline("matches"))
    best_match = F.min(
        F.struct("edits", "start", (F.col("start") + F.col("length")).alias("end"))
    )
    return (
        matches.groupBy("doc_id", "item_id")
        .agg(best_match.alias("closest"))
        .select("doc_id", "item_id", "closest.*")
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_share: float = 0.15,
    recall: float = 0.99,
    min_words: int = 8,
) -> DataFrame:
    """Drop documents that contain a benchmark item. If a row matches, all rows with its id (even null) are dropped."""
    matches = find_contamination(docs, benchmark, max_edit_share, recall, min_words)
    return exclude_doc_ids(docs, scratch_table(matches.select("doc_id")))
