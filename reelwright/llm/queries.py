"""Queries that run each operator on its full table with production parameters and summarise results per document."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.llm.chats import format_chats
from reelwright.llm.decontamination import find_contamination
from reelwright.llm.exact_dedup import find_exact_duplicates
from reelwright.llm.jaccard import find_near_duplicates
from reelwright.llm.license_rules import FIRST_PLAIN_PHRASE_INDEX
from reelwright.llm.licenses import find_licenses
from reelwright.llm.mixing import MixPlan, round_robin_weights, plan_mix
from reelwright.llm.quality import score_quality
from reelwright.llm.substrings import remove_duplicate_substrings
from reelwright.llm.tables import read_documents, read_table
from reelwright.llm.token_shards import read_token_shards, write_token_shards
from reelwright.runtime import resolve_output_dir

__all__ = [
    "source_mix",
    "license_scan",
    "exact_dedup",
    "substring_dedup",
    "chat_formatting",
    "quality_classifier",
    "jaccard_join",
    "decontamination",
    "token_shards",
]

TOKENIZER_NAME = "byte_bpe_50k.json"


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding the 20% held out for evaluation."""
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def export_tokens(
    docs: DataFrame, out_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards, read them back, and return each document's offset, token count and token id checksum.

    The tokenizer is loaded from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
    """
    shard_dir = resolve_output_dir(docs.sparkSession, out_dir)
    write_token_shards(
        docs,
        shard_dir,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME),
    )
    shards = read_token_shards(docs.sparkSession, shard_dir)
    return shards.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def plan_production_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus size, with round-robin source weights of 5, 2 and 1 and at most two epochs."""
    return plan_mix(docs, round_robin_weights(5, 2, 1), budget=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the production mix samples from each document, with its source's size and target."""
    sampled_counts = plan_production_mix(read_documents(spark, data_dir)).taken()
    return sampled_counts.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences. The base columns count plain-phrase matches, even if a better rule covers them."""

    def join_distinct_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    scanned = find_licenses(read_documents(spark, data_dir))
    return scanned.withColumn(
        "base",
        F.filter("matches", lambda match: match["rule"] >= FIRST_PLAIN_PHRASE_INDEX),
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").cast("long").alias("first_word"),
        F.array_max("base.start").cast("long").alias("last_word"),
        join_distinct_labels(F.col("base.label")).alias("base_labels"),
        join_distinct_labels(F.concat("base.label", "detections.label")).alias(
            "labels"
        ),
        F.coalesce(F.array_max("detections.confidence"), F.lit(0.0)).alias("score"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, the id to keep, and the digest of the normalised text."""
    duplicates = find_exact_duplicates(
        read_documents(spark, data_dir), with_digests=True
    )
    return duplicates.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans seen in earlier documents, and return word counts and a digest of the remaining text."""
    deduplicated = remove_duplicate_substrings(
        read_documents(spark, data_dir), min_words=50
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with their training spans, dropping duplicates and prefixes of longer ones."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out from training."""
    scored = score_quality(
        read_documents(spark, data_dir), read_training_labels(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.9 on three-word shingles."""
    return find_near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, threshold=0.9
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the matched item ids and the minimum edit distance.

    Rows that share an id (including a null id) get the same result.
    """
    docs = read_documents(spark, data_dir)
    matches_by_doc = find_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    ).groupBy(F.col("doc_id").alias("leak_id"))
    item_ids = F.array_join(
        F.sort_array(F.collect_list("item_id")).cast("array<string>"), ","
    )
    summary = matches_by_doc.agg(
        F.count("*").alias("n_items"),
        item_ids.alias("item_ids"),
        F.min("edits").alias("min_edits"),
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("leak_id"))
    joined = (
        docs.select("doc_id")
        .join(summary, join_condition, "left")
        .fillna({"n_items": 0, "item_ids": ""})
    )
    return joined.select(
        "doc_id",
        (F.col("n_items") > 0).alias("contaminated"),
        "n_items",
        "item_ids",
        "min_edits",
    )


def token_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export token shards and return each document's offset, length and checksum, as read back from the files."""
    return export_tokens(read_table(spark, data_dir, "documents"), out_dir)
