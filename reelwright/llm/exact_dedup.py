"""Exact copies, found by progressive refinement with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.llm.words import WHITESPACE_PATTERN
from reelwright.operators.joins import broadcast_or_salted_join, split_by_bloom_filter
from reelwright.runtime import scratch_table


def remove_whitespace(text: Column) -> Column:
    """What is compared of a text: all but its white space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITESPACE_PATTERN, "")


def _filter_duplicate_keys(rows: DataFrame, *key: str) -> DataFrame:
    """The rows that share `key` with another. Lone rows are taken out by id, so no join is on a hot key."""
    groups = rows.groupBy(*key).agg(
        F.count("*").alias("n_rows"), F.min("doc_id").alias("doc_id")
    )
    return rows.join(groups.filter(F.col("n_rows") == 1), ["doc_id", *key], "left_anti")


def find_exact_duplicates(
    docs: DataFrame, prefix_chars: int = 64, with_digests: bool = False
) -> DataFrame:
    """Group the documents whose texts are equal but for white space: `doc_id, keep_id, group_size, kept`.

    Documents are grouped by length, those with company by a hash of their first `prefix_chars`
    characters, and only those that still have company are read again for a SHA-256 of the whole
    text. No text is shuffled. A group keeps its longest original text, and then its smallest id.
    `with_digests` adds that hash as `digest`, at the price of reading the lone documents again too.

    Null, empty and blank texts form one group. There is one result per input row: a repeated row
    counts towards its group's size each time, and `kept` is true for all rows of the id that stays.
    A null id loses every tie. An empty table gives no rows.
    """
    rows = docs.select("doc_id", remove_whitespace(F.col("text")).alias("content"))
    prefix = F.xxhash64(F.substring("content", 1, prefix_chars))
    outlines = scratch_table(
        rows.select(
            "doc_id", F.octet_length("content").alias("length"), prefix.alias("prefix")
        )
    )
    survivors = scratch_table(
        _filter_duplicate_keys(
            _filter_duplicate_keys(outlines, "length"), "length", "prefix"
        ).select("doc_id")
    )

    suspects, lone = split_by_bloom_filter(
        docs.select("doc_id", "text"), survivors, "doc_id"
    )
    digest = F.unhex(F.sha2(remove_whitespace(F.col("text")), 256)).alias("digest")
    hashed = scratch_table(
        suspects.select(
            "doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"), digest
        )
    )
    best = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id"))[
        "doc_id"
    ]
    groups = scratch_table(
        hashed.groupBy("digest").agg(
            best.alias("keep_id"), F.count("*").alias("n_rows")
        )
    )

    grouped = broadcast_or_salted_join(hashed, groups, "digest", "doc_id").select(
        "doc_id", "keep_id", F.col("n_rows").alias("group_size"), "digest"
    )
    verdicts = grouped.union(lone.select("doc_id", "doc_id", F.lit(1), digest))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return verdicts.select(
        "doc_id", "keep_id", "group_size", kept, *(["digest"] if with_digests else [])
    )
