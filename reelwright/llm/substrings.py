"""Cross-document substring deduplication, using winnowing and seed-and-extend matching.

Each sliding window of words selects its minimum-hash n-gram as its anchor, so identical windows select
the same anchor at the same offset. The windows that select one anchor occurrence span its *reach*.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwright.llm.frames import deduplicate_by_doc_id, join_annotations
from reelwright.llm.words import (
    RollingHash,
    WordBatch,
    to_list_array,
    concat_ranges,
    slices,
    split_words,
)
from reelwright.operators.joins import salted_join, split_by_bloom_filter
from reelwright.runtime import scratch_table

_ANCHORS_SCHEMA = "doc_id bigint, anchor bigint, reach bigint, before int, length int, starts array<bigint>"
_POSITION_BITS = 32


def _winnow(ngram_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of each sliding window's minimum hash, leftmost on ties. `window_size` must be a power of 2."""
    minima = ngram_hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    for level in range(window_size.bit_length() - 1):
        minima = np.minimum(minima[: -(2**level)], minima[2**level :])
    return (minima & (2**_POSITION_BITS - 1)).view(np.int64)


def _extract_anchors(
    min_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit a row per document and distinct reach, with its hash, `length`, anchor offset (`before`) and `starts`."""
    ngrams_per_window = 2 ** (max(min_words * 2 // 3, 1).bit_length() - 1)
    for batch in slices(batches):
        words = WordBatch(batch["text"])
        windows = concat_ranges(
            words.offsets[:-1], np.maximum(words.counts - min_words + 1, 0)
        )
        if not len(windows):
            continue
        rolling_hash = RollingHash(words.fingerprints())
        ngram_hashes = rolling_hash.sliding(min_words - ngrams_per_window + 1)
        selected = _winnow(ngram_hashes, ngrams_per_window)[windows]
        bounds = np.flatnonzero(np.diff(selected, prepend=-1, append=-1))
        positions = selected[bounds[:-1]]
        starts = windows[bounds[:-1]]
        stops = windows[bounds[1:] - 1] + min_words
        doc_indices = words.owners(positions)
        reach_hashes = rolling_hash.between(starts, stops).view(np.int64)

        order = np.lexsort((reach_hashes, doc_indices))
        group_starts = np.flatnonzero(
            np.diff(doc_indices[order], prepend=-1)
            | np.diff(reach_hashes[order], prepend=0)
        )
        first_indices = order[group_starts]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices[first_indices]),
                "anchor": ngram_hashes[positions[first_indices]].view(np.int64),
                "reach": reach_hashes[first_indices],
                "before": (positions - starts)[first_indices].astype(np.int32),
                "length": (stops - starts)[first_indices].astype(np.int32),
                "starts": to_list_array(
                    (starts - words.offsets[doc_indices])[order],
                    np.diff(group_starts, append=len(order)),
                ),
            }
        )


def _find_seeds(docs: DataFrame, min_words: int) -> DataFrame:
    """Return each occurrence of a duplicated anchor, joined to that anchor's earliest occurrence (`lead`)."""
    anchors = scratch_table(
        docs.mapInArrow(partial(_extract_anchors, min_words), _ANCHORS_SCHEMA)
    )
    earliest = F.min(
        F.struct(
            "doc_id", F.col("starts")[0].alias("start"), "before", "length", "reach"
        )
    )
    anchor_stats = anchors.groupBy("anchor").agg(
        earliest.alias("lead"), F.count("*").alias("n_rows")
    )
    duplicate_anchors = scratch_table(anchor_stats.filter(F.col("n_rows") > 1))
    candidates, _ = split_by_bloom_filter(anchors, duplicate_anchors, "anchor")
    return scratch_table(
        salted_join(candidates, duplicate_anchors, "anchor", "doc_id").drop("n_rows")
    )


def _with_passages(seeds: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the text of each seed's reach (`passage`) and of its lead's (`lead_passage`) in one scan of `docs`."""
    seed_spans = seeds.select(
        "doc_id",
        "anchor",
        "before",
        "length",
        "starts",
        F.col("lead.doc_id").alias("lead_id"),
    )
    lead_spans = seeds.groupBy("anchor", "lead").agg(F.count("*").alias("n_rows"))
    lead_spans = lead_spans.select(
        "lead.doc_id",
        "anchor",
        "lead.before",
        "lead.length",
        F.array("lead.start").alias("starts"),
        "n_rows",
    )
    requests = seed_spans.unionByName(lead_spans, allowMissingColumns=True)
    requests_by_doc = scratch_table(
        requests.groupBy("doc_id").agg(F.collect_list(F.struct("*")).alias("requests"))
    )

    def extract_passages(words: Column) -> Column:
        def add_passage(span: Column) -> Column:
            return span.withField(
                "passage",
                F.array_join(
                    F.slice(words, span["starts"][0] + 1, span["length"]), " "
                ),
            )

        return F.transform("requests", add_passage)

    # Wrap the words in a one-element array so that Spark splits the text once, not once per request.
    extracted = F.flatten(
        F.transform(F.array(split_words(F.col("text"))), extract_passages)
    )
    candidate_docs, _ = split_by_bloom_filter(docs, requests_by_doc, "doc_id")
    passages = scratch_table(
        candidate_docs.join(requests_by_doc, "doc_id").select(F.inline(extracted))
    )
    is_lead = F.col("n_rows").isNotNull()
    lead_passages = passages.filter(is_lead).select(
        "anchor",
        "n_rows",
        F.col("before").alias("lead_before"),
        F.col("passage").alias("lead_passage"),
    )
    return salted_join(
        passages.filter(~is_lead).drop("n_rows"), lead_passages, "anchor", "doc_id"
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two word arrays."""
    is_equal = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return F.array_position(F.array_append(is_equal, False), False) - 1


def _extend_seeds(seeds: DataFrame, docs: DataFrame, min_words: int) -> DataFrame:
    """Extend each seed left and right, word by word, for as long as it matches its lead.

    The match spans [`first`, `stop`) within the reach. `open_windows` lists the windows it does not fully cover.
    """

    def left_context(words_col: str, offset_col: str) -> Column:
        return F.reverse(F.slice(words_col, 1, F.col(offset_col)))

    def right_context(words_col: str, offset_col: str) -> Column:
        return F.slice(words_col, F.col(offset_col) + 1, F.size(words_col))

    def build_window(start: Column) -> Column:
        fingerprint = F.xxhash64(F.slice("ours", start + 1, min_words))
        return F.struct(
            start.alias("first"),
            F.struct("anchor", fingerprint.alias("words")).alias("window"),
        )

    pairs = _with_passages(seeds, docs).withColumns(
        {"ours": F.split("passage", " "), "theirs": F.split("lead_passage", " ")}
    )
    matches = pairs.withColumns(
        {
            "first": F.col("before")
            - _common_prefix_length(
                left_context("ours", "before"), left_context("theirs", "lead_before")
            ),
            "stop": F.col("before")
            + _common_prefix_length(
                right_context("ours", "before"), right_context("theirs", "lead_before")
            ),
        }
    )
    uncovered_starts = F.filter(
        F.sequence(F.lit(0), F.col("length") - min_words),
        lambda start: (start < F.col("first")) | (start + min_words > F.col("stop")),
    )
    return matches.select(
        "doc_id",
        "lead_id",
        "starts",
        "first",
        "stop",
        F.transform(uncovered_starts, build_window).alias("open_windows"),
    )


def _find_non_lead_matches(extended_seeds: DataFrame, min_words: int) -> DataFrame:
    """Find duplicates among the uncovered windows, since later documents can match each other but not the lead."""
    windows = extended_seeds.select("doc_id", "starts", F.inline("open_windows"))
    window_stats = windows.groupBy("window").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows")
    )
    duplicate_windows = scratch_table(window_stats.filter(F.col("n_rows") > 1))
    candidates, _ = split_by_bloom_filter(windows, duplicate_windows, "window")
    joined = salted_join(candidates, duplicate_windows, "window", "doc_id")
    return joined.filter(F.col("doc_id") > F.col("first_id")).withColumn(
        "stop", F.col("first") + min_words
    )


def _merge_intervals(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches within each document."""
    intervals = matches.withColumn("origin", F.explode("starts")).select(
        "doc_id",
        (F.col("origin") + F.col("first")).alias("start"),
        (F.col("origin") + F.col("stop")).alias("end"),
    )
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    after_gap = F.col("start") > F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    labeled = intervals.withColumn("after_gap", after_gap).withColumn(
        "chain", F.count_if("after_gap").over(doc_window)
    )
    merged = labeled.groupBy("doc_id", "chain").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.drop("chain")


def _find_duplicate_spans(docs: DataFrame, min_words: int) -> DataFrame:
    seeds = _find_seeds(docs, min_words)
    columns = ["doc_id", "starts", "first", "stop"]
    # Equal fingerprints mean that the entire reach matches, so no text comparison is needed.
    is_full_match = F.col("reach") == F.col("lead.reach")
    full_matches = seeds.filter(
        is_full_match & (F.col("doc_id") > F.col("lead.doc_id"))
    ).withColumns({"first": F.lit(0), "stop": F.col("length")})
    extended = scratch_table(
        _extend_seeds(seeds.filter(~is_full_match), docs, min_words)
    )
    partial_matches = extended.filter(
        (F.col("stop") - F.col("first") >= min_words)
        & (F.col("doc_id") > F.col("lead_id"))
    )
    non_lead_matches = _find_non_lead_matches(extended, min_words)
    return _merge_intervals(
        full_matches.select(columns)
        .union(partial_matches.select(columns))
        .union(non_lead_matches.select(columns))
    )


def remove_duplicate_substrings(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every sequence of `min_words` words that also occurs in a document with a smaller id.

    Returns `doc_id`, `n_words`, `n_removed`, `repeats` (the maximal duplicate spans, as zero-based word
    offsets `start` and exclusive `end`) and `text` (the remaining words, joined by single spaces).
    Duplicates are detected on the original input. Each anchor occurrence is compared only with the
    earliest one, so the cost is linear rather than quadratic in the number of copies of a passage.

    Text repeated only within one document is kept. Null and empty texts produce an empty text. Rows
    with a null id are dropped, and rows that share an id are deduplicated to the maximum text. An
    empty input returns no rows.
    """
    docs = deduplicate_by_doc_id(docs.select("doc_id", "text"))
    spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    spans_by_doc = scratch_table(
        _find_duplicate_spans(docs, min_words)
        .groupBy("doc_id")
        .agg(spans.alias("repeats"))
    )
    tokenized = join_annotations(docs, spans_by_doc).select(
        "doc_id",
        F.coalesce("repeats", F.array()).alias("repeats"),
        split_words(F.col("text")).alias("words"),
    )

    n_words = F.size("words").cast("long")
    retained_segments = F.zip_with(
        F.array_prepend("repeats.end", F.lit(0).cast("long")),
        F.array_append("repeats.start", n_words),
        lambda start, stop: F.slice("words", start + 1, stop - start),
    )
    n_removed = F.aggregate(
        "repeats",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    text = F.array_join(F.flatten(retained_segments), " ")
    return tokenized.select(
        "doc_id",
        n_words.alias("n_words"),
        n_removed.alias("n_removed"),
        "repeats",
        text.alias("text"),
    )
