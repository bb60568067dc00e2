"""Weighted source mixing, interleaved so that the target weights hold throughout the training order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.llm.frames import (
    deduplicate_by_doc_id,
    with_exclusive_prefix_sums,
    integer_divide,
)
from reelwright.llm.words import WORD_PATTERN, split_words
from reelwright.operators.joins import broadcast_or_salted_join
from reelwright.operators.ranking import with_global_row_number
from reelwright.runtime import scratch_table, shuffle_partitions

_SOURCES_PER_SECTION = 4096
_SECTIONS_PER_PARTITION = 8


def round_robin_weights(*weights: float) -> Column:
    """Return an expression that assigns `weights` round-robin to the sources, ordered by name."""
    return F.lit([float(weight) for weight in weights])[
        (F.col("source_rank") % len(weights)).cast("int")
    ]


def _source_join_key() -> Column:
    """Build a null-safe join key from `source` that sorts nulls last."""
    source = F.col("source")
    return F.struct(
        source.isNull().alias("is_null"), F.coalesce(source, F.lit("")).alias("value")
    ).alias("name")


def _shuffle_key(epoch: Column, seed: int) -> Column:
    """Build the sort key that shuffles a source's documents: epoch, then a seeded hash (`ticket`) below 2 ** 62."""
    doc_hash = F.shiftrightunsigned(F.xxhash64("doc_id", epoch, F.lit(seed)), 2)
    return F.struct(epoch.alias("epoch"), doc_hash.alias("ticket"), "doc_id")


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a source mix.

    `documents` has columns `doc_id, source, size, source_size, target`, with sizes and targets in words.
    `schedule` has columns `slot, position, source, doc_id, size, epoch, first_word, n_words`, with one row
    per document segment in a block. Sorting it by `slot` and `position` gives the training order.
    """

    documents: DataFrame
    schedule: DataFrame
    seed: int

    def taken(self) -> DataFrame:
        """Return `documents` with a `taken` column: the number of words sampled from each, including repeats."""
        totals = self.schedule.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
        return self.documents.join(totals, "doc_id", "left").fillna(0, ["taken"])

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each row of `docs` once for every time the mix samples it.

        The document truncated at its source's target is included if at least half of it is sampled.
        Copy counts are derived from each source's last shuffle key, which avoids joining texts to the schedule.
        """
        included = self.schedule.filter(
            2 * (F.col("first_word") + F.col("n_words")) >= F.col("size")
        )
        last_keys = included.groupBy(_source_join_key()).agg(
            F.max(_shuffle_key(F.col("epoch"), self.seed)).alias("last"),
            F.count("*").alias("n_rows"),
        )
        non_empty_docs = deduplicate_by_doc_id(docs).filter(
            F.col("text").rlike(WORD_PATTERN)
        )
        keyed_docs = non_empty_docs.select(
            "doc_id", _source_join_key(), F.struct("*").alias("row")
        )
        joined = broadcast_or_salted_join(
            keyed_docs, scratch_table(last_keys), "name", "doc_id"
        )
        n_copies = F.col("last.epoch") + (
            _shuffle_key(F.col("last.epoch"), self.seed) <= F.col("last")
        ).cast("int")
        return joined.select(F.inline(F.array_repeat("row", n_copies.cast("int"))))


def _allocate_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's `target` by water-filling: capped sources' excess is redistributed to the rest by weight."""
    cap = max_epochs * F.col("source_size")
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= words_per_weight * weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn("target", F.least(cap, words_per_weight * weight))
        words_per_weight = next_words_per_weight


def _van_der_corput(index: Column, n_bits: int) -> Column:
    """Reverse the bits of `index` to get its van der Corput point, scaled to the range [0, 2 ** `n_bits`)."""
    return sum(
        (
            F.shiftright(index, bit).bitwiseAND(1) * 2 ** (n_bits - 1 - bit)
            for bit in range(n_bits)
        ),
        F.lit(0),
    )


def _assign_slots(sources: DataFrame, n_sections: int) -> DataFrame:
    """Assign each `slot` a source and one `block` of that source.

    Each source gets a range with one point per block. The van der Corput sequence visits every point
    exactly once, so the block counts are exact. Slots whose point falls outside all ranges are unused.
    """
    n_blocks, n_sources = sources.agg(
        F.coalesce(F.sum("blocks"), F.lit(0)), F.count("*")
    ).first()
    n_bits = max(n_blocks - 1, 0).bit_length()
    bin_width = n_blocks // max(n_sections, n_sources) + 1
    source_section = integer_divide("source_rank", _SOURCES_PER_SECTION)
    ranges = with_exclusive_prefix_sums(
        sources.filter(F.col("blocks") > 0),
        [],
        source_section,
        ["source_rank"],
        {"low": F.col("blocks")},
    )
    low = F.col("low")
    high = F.col("low") + F.col("blocks") - 1

    # Use equal-width bins to turn the point-to-source range join into an equi-join.
    bin_ids = F.sequence(
        integer_divide(low, bin_width), integer_divide(high, bin_width)
    )
    binned_ranges = ranges.select(
        "source_rank", low, high.alias("high"), F.explode(bin_ids).alias("cell")
    )
    points = (
        sources.sparkSession.range(2**n_bits)
        .toDF("slot")
        .withColumn("point", _van_der_corput(F.col("slot"), n_bits))
    )
    candidates = points.withColumn("cell", integer_divide("point", bin_width)).join(
        binned_ranges, "cell"
    )
    slots = candidates.filter(F.col("point").between(low, F.col("high"))).select(
        "slot", "source_rank"
    )
    slot_section = integer_divide("slot", 2**n_bits // n_sections + 1)
    return with_exclusive_prefix_sums(
        slots, ["source_rank"], slot_section, ["slot"], {"block": F.lit(1)}
    )


def _split_into_blocks(
    documents: DataFrame, block_words: int, n_sections: int, seed: int
) -> DataFrame:
    """Reshuffle each source per epoch, truncate the stream at its quota, and split it into fixed-size blocks."""
    epochs = F.sequence(
        F.lit(0), integer_divide(F.col("quota") - 1, F.col("source_size"))
    )
    doc_epochs = documents.filter((F.col("size") > 0) & (F.col("quota") > 0)).select(
        "source_rank",
        "source",
        "quota",
        "doc_id",
        "size",
        F.explode(epochs).alias("epoch"),
    )
    doc_epochs = doc_epochs.withColumn("draw", _shuffle_key(F.col("epoch"), seed))
    section = F.struct("epoch", integer_divide("draw.ticket", 2**62 // n_sections + 1))
    stream = with_exclusive_prefix_sums(
        doc_epochs, ["source_rank"], section, ["draw"], {"begin": F.col("size")}
    )

    doc_start = F.col("begin")
    doc_end = F.least(F.col("begin") + F.col("size"), "quota")
    block_ids = F.sequence(
        integer_divide(doc_start, block_words), integer_divide(doc_end - 1, block_words)
    )
    block_start = F.col("block") * block_words
    start = F.greatest(doc_start, block_start)
    end = F.least(doc_end, block_start + block_words)
    segments = stream.filter(doc_start < doc_end).withColumn(
        "block", F.explode(block_ids)
    )
    return segments.withColumns(
        {
            "position": start - block_start,
            "first_word": start - doc_start,
            "n_words": end - start,
        }
    )


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Allocate `budget` times the corpus word count across the `source` values, and schedule their blocks.

    `weight` is an expression over `source`, `source_size` and `source_rank`, the zero-based rank of
    the source in code-point order. Each source is capped at `max_epochs` epochs, and its excess is
    redistributed to the others by weight. Slots are assigned to sources by mapping van der Corput
    points through the cumulative targets, and a source's n-th slot holds the n-th block of its shuffled
    documents. Each source meets its target to the nearest word. The plan is deterministic for a given
    `seed`, regardless of partitioning.

    A null source is treated as a separate source, ranked last, and a null weight as 0. Documents with
    no words are listed but never sampled. Rows with a null id are dropped, and duplicate ids are
    deduplicated by keeping the row with the greatest text. Empty input produces an empty mix.
    """
    n_sections = shuffle_partitions(docs.sparkSession) * _SECTIONS_PER_PARTITION
    word_count = F.size(split_words(F.col("text"))).cast("long")
    doc_sizes = scratch_table(
        deduplicate_by_doc_id(docs).select(
            "doc_id", _source_join_key(), word_count.alias("size")
        )
    )
    totals = scratch_table(
        doc_sizes.groupBy("name").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("n_rows")
        )
    )
    ranked = with_global_row_number(totals, "source_rank", ["name"], after=-1)
    named = ranked.withColumn(
        "source", F.when(~F.col("name.is_null"), F.col("name.value"))
    )
    weighted = scratch_table(
        named.withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
    )
    quota = F.round("target").cast("long")
    sources = _allocate_targets(weighted, budget, max_epochs).withColumns(
        {"quota": quota, "blocks": integer_divide(quota + block_words - 1, block_words)}
    )

    documents = broadcast_or_salted_join(doc_sizes, sources, "name", "doc_id")
    segments = _split_into_blocks(documents, block_words, n_sections, seed)
    schedule = segments.join(
        _assign_slots(sources, n_sections), ["source_rank", "block"]
    )
    return MixPlan(
        documents.select("doc_id", "source", "size", "source_size", "target"),
        schedule.select(
            "slot",
            "position",
            "source",
            "doc_id",
            "size",
            "epoch",
            "first_word",
            "n_words",
        ),
        seed,
    )
