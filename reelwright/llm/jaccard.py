"""Exact Jaccard similarity self-join of documents on their word shingles, using signature trees.

A single tree over the whole corpus would have saturated bitmaps. Spark therefore first groups the
documents into blocks such that any two similar documents share a block, then splits the blocks
into tiles of bounded size. A separate tree is built for each tile.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwright.llm.components import connected_components
from reelwright.llm.frames import deduplicate_by_doc_id, join_texts, exclude_doc_ids
from reelwright.llm.memory import small_batches
from reelwright.llm.shingles import RarityOrder, Shingles
from reelwright.llm.signature_trees import SignatureTree
from reelwright.llm.words import to_list_array, slices
from reelwright.operators.joins import (
    broadcast_or_salted_join,
    salted_join,
    split_by_bloom_filter,
)
from reelwright.runtime import scratch_table

# A tile holds two chunks. A document's load is its shingle count plus a fixed overhead that caps documents per chunk.
_CHUNK_LOAD = 2**19
_LOAD_PER_DOCUMENT = 512

_LINKS_SCHEMA = "doc_id bigint, parent_id bigint"
_SHINGLE_SETS_SCHEMA = (
    "doc_id bigint, size bigint, spare bigint, digest binary, prefix array<bigint>"
)


@dataclass(frozen=True)
class _JaccardSimilarity:
    """The shingle width and similarity threshold, with the Arrow functions that apply them to texts."""

    width: int
    threshold: Fraction

    @classmethod
    def of(cls, shingle_words: int, threshold: float) -> _JaccardSimilarity:
        """Validate the threshold and store it as a fraction, so that ties are decided in integer arithmetic."""
        if not 0 < threshold <= 1:
            raise ValueError(
                f"The threshold must be above 0 and at most 1, not {threshold}"
            )
        return cls(shingle_words, Fraction(threshold).limit_denominator(10**6))

    def outline(
        self, rarity_order: RarityOrder, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each document's shingle set `size`, its `digest` and a `prefix` of its rarest shingles.

        Prefix filtering relies on two similar sets sharing at least one prefix shingle. The prefixes are
        longer than the minimum, so this still holds when each side ignores any `spare` shingles of its own.
        """
        num, denom = self.threshold.as_integer_ratio()
        for batch in slices(batches):
            shingles = Shingles(batch["text"], self.width)
            sets = shingles.sets(rarity_order.tokens(shingles))
            sizes = np.array([len(tokens) for tokens in sets])
            spare, partner_spare = (
                size * min(num, denom - num) // (8 * denom)
                for size in (sizes, sizes * denom // num)
            )
            lengths = np.minimum(
                sizes * (denom - num) // denom + 1 + spare + partner_spare, sizes
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": sizes,
                    "spare": spare,
                    "digest": [sha256(tokens).digest()[:16] for tokens in sets],
                    "prefix": to_list_array(
                        np.concatenate(
                            [tokens[:n] for tokens, n in zip(sets, lengths)]
                        ),
                        lengths,
                    ),
                }
            )

    def _tree(self, tile: pa.Table) -> tuple[SignatureTree, pa.Table]:
        """Build the signature tree for a tile and return it with the non-text columns in leaf order."""
        shingles = Shingles(tile["text"].combine_chunks(), self.width)
        sets = shingles.sets(shingles.hashes)
        # Sets with the same minimum hash are likely to be similar, so group them under the same nodes.
        order = sorted(range(len(sets)), key=lambda i: (sets[i][0], len(sets[i])))
        return SignatureTree([sets[i] for i in order]), tile.drop_columns("text").take(
            order
        )

    def link(self, tile: pa.Table) -> pa.Table:
        """Return the links that merge components within a tile. There are always fewer links than documents."""
        tree, leaves = self._tree(tile)
        old_labels = leaves["component_id"].to_numpy()
        new_labels = tree.connect(old_labels, self.threshold)
        merged_ids, first_indices = np.unique(
            old_labels[old_labels != new_labels], return_index=True
        )
        return pa.table(
            {
                "doc_id": merged_ids,
                "parent_id": new_labels[old_labels != new_labels][first_indices],
            }
        )

    def count(self, tile: pa.Table) -> pa.Table:
        """Count each set's similar documents in the tile's other `chunk`, or in its own for a single-chunk tile."""
        tree, leaves = self._tree(tile)
        chunks, partners, copies = (
            leaves[name].to_numpy() for name in ("chunk", "partner", "copies")
        )
        labels = np.where(chunks == partners, np.arange(len(leaves)), chunks)
        counts = np.zeros(len(leaves), np.int64)
        for left, right in tree.similar_pairs(labels, self.threshold):
            counts[left] += copies[right]
            counts[right] += copies[left]
        return pa.table({"digest": leaves["digest"], "n_links": counts})


def _link_identical_sets(sets: DataFrame) -> DataFrame:
    """Link each document to the smallest id with an identical shingle set, which represents it in the join."""
    digests = sets.filter(F.col("size") > 0).select("doc_id", "digest")
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("parent_id"), F.count("*").alias("n_rows")
    )
    joined = broadcast_or_salted_join(
        digests, scratch_table(groups.filter(F.col("n_rows") > 1)), "digest", "doc_id"
    )
    return joined.select("doc_id", "parent_id").filter(
        F.col("doc_id") != F.col("parent_id")
    )


def _assign_blocks(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per candidate document and `block`, with the document's `load` and the block's count of `chunks`.

    Each shared prefix shingle assigns its documents to the block keyed by their smallest id. A group
    of near-duplicates therefore ends up in a few blocks instead of one block per shingle.
    """
    postings = sets.select(
        "doc_id", "size", "spare", F.posexplode("prefix").alias("place", "token")
    )
    token_stats = postings.groupBy("token").agg(
        F.min("doc_id").alias("block"), F.count("*").alias("n_rows")
    )
    shared_tokens = scratch_table(token_stats.filter(F.col("n_rows") > 1))
    candidate_postings, _ = split_by_bloom_filter(postings, shared_tokens, "token")
    candidate_blocks = (
        salted_join(candidate_postings, shared_tokens, "token", "doc_id")
        .groupBy("doc_id", "size", "spare", "block")
        .agg(F.count("*").alias("tokens"), F.min("place").alias("place"))
    )
    # Use the `spare` budget to prune the blocks with the fewest shingles. Shingles before the first shared one can't match.
    doc_window = Window.partitionBy("doc_id")
    scored_blocks = candidate_blocks.withColumns(
        {
            "spent": F.sum("tokens").over(doc_window.orderBy("tokens", "block")),
            "most_overlap": F.col("size") - F.min("place").over(doc_window),
            "load": F.col("size") + _LOAD_PER_DOCUMENT,
        }
    )
    members = scratch_table(
        scored_blocks.filter(F.col("spent") > F.col("spare")).select(
            "doc_id", "block", "size", "most_overlap", "load"
        )
    )
    blocks = members.groupBy("block").agg(
        F.count("*").alias("n_rows"),
        F.min("size").alias("smallest"),
        _chunk_count(F.sum("load")).alias("chunks"),
    )
    num, denom = threshold.as_integer_ratio()
    can_meet_threshold = F.col("most_overlap") * (num + denom) >= num * (
        F.col("size") + F.col("smallest")
    )
    joined = broadcast_or_salted_join(
        members, scratch_table(blocks.filter(F.col("n_rows") > 1)), "block", "doc_id"
    )
    return joined.filter(can_meet_threshold).select("doc_id", "block", "load", "chunks")


def _chunk_count(load: Column) -> Column:
    return F.ceil(load / _CHUNK_LOAD)


def _assign_chunk(num_chunks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id", "block"), num_chunks)


def _build_adjacent_tiles(members: DataFrame) -> DataFrame:
    """Pair each chunk of a block with the next. This fully covers a small block and connects most of a large one."""
    chunk = _assign_chunk(F.col("chunks"))
    tiles = F.sequence(
        F.greatest(chunk - 1, F.lit(0)),
        F.greatest(F.least(chunk, F.col("chunks") - 2), F.lit(0)),
    )
    return members.select(
        "doc_id",
        F.col("doc_id").alias("component_id"),
        "block",
        F.explode(tiles).alias("tile"),
    )


def _build_remaining_tiles(
    members: DataFrame, known_components: DataFrame
) -> DataFrame:
    """Build tiles for all pairs in a block, except pairs within its largest component, which are already connected."""
    labelled = scratch_table(
        members.join(known_components, "doc_id", "left").withColumn(
            "component_id", F.coalesce("component_id", "doc_id")
        )
    )
    component_stats = labelled.groupBy("block", "component_id").agg(
        F.sum("load").alias("load"), F.count("*").alias("n_rows")
    )
    blocks = component_stats.groupBy("block").agg(
        F.max_by("component_id", "load").alias("main_id"),
        _chunk_count(F.max("load")).alias("main_chunks"),
        _chunk_count(F.sum("load") - F.max("load")).alias("stray_chunks"),
        F.sum("n_rows").alias("n_rows"),
    )
    is_main = F.col("component_id") == F.col("main_id")
    main_chunks = F.col("main_chunks")
    other_chunks = F.col("stray_chunks")
    chunk = F.when(is_main, other_chunks + _assign_chunk(main_chunks)).otherwise(
        _assign_chunk(other_chunks)
    )
    partners = F.sequence(
        F.lit(0),
        F.when(is_main, other_chunks).otherwise(other_chunks + main_chunks) - 1,
    )
    unresolved = broadcast_or_salted_join(
        labelled, scratch_table(blocks.filter(other_chunks > 0)), "block", "doc_id"
    )
    paired = unresolved.withColumn("partner", F.explode(partners))
    tile = F.least(chunk, "partner") * (other_chunks + main_chunks) + F.greatest(
        chunk, "partner"
    )
    return paired.filter(chunk != F.col("partner")).select(
        "doc_id", "component_id", "block", tile.alias("tile")
    )


def _find_components(docs: DataFrame, similarity: _JaccardSimilarity) -> DataFrame:
    def find_links(tiles: DataFrame) -> DataFrame:
        grouped = join_texts(tiles, docs).groupBy("block", "tile")
        return scratch_table(
            grouped.applyInArrow(lambda tile: similarity.link(tile), _LINKS_SCHEMA)
        )

    with small_batches(docs.sparkSession):
        rarity_order = RarityOrder.measure(docs, similarity.width)
        sets = scratch_table(
            docs.select("doc_id", "text").mapInArrow(
                partial(similarity.outline, rarity_order), _SHINGLE_SETS_SCHEMA
            )
        )
    duplicate_links = scratch_table(_link_identical_sets(sets))
    members = scratch_table(
        _assign_blocks(exclude_doc_ids(sets, duplicate_links), similarity.threshold)
    )
    links = find_links(_build_adjacent_tiles(members))
    large_block_members = members.filter(F.col("chunks") > 2)
    if not large_block_members.isEmpty():
        links = links.union(
            find_links(
                _build_remaining_tiles(large_block_members, connected_components(links))
            )
        )
    joined = sets.join(
        connected_components(links.union(duplicate_links)), "doc_id", "left"
    )
    component_id = F.coalesce("component_id", "doc_id")
    return joined.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        "digest",
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each document's `n_shingles` and `component_id`, the smallest id in its connected component.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least `threshold`
    (inclusive). The result is exact, barring a collision of 64-bit fingerprints. Pairs that are
    already connected are not compared, so the cost of a large group of near-duplicates is linear in
    its size. A large group whose similarity is just below the threshold still has quadratic cost.

    A text with fewer than `shingle_words` words counts as one shingle. Null, empty and blank texts
    are never linked. Rows with a null id are dropped, and duplicate ids are deduplicated by keeping
    the greatest text. Empty input returns no rows.
    """
    similarity = _JaccardSimilarity.of(shingle_words, threshold)
    return _find_components(
        deduplicate_by_doc_id(docs.select("doc_id", "text")), similarity
    ).drop("digest")


def count_links(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the result of `find_near_duplicates` plus `n_links`, the number of documents directly linked to each one.

    Identical sets are counted by aggregation, but the distinct sets in a component must be compared pairwise.
    The work is distributed across tiles and pairs are never shuffled, but the runtime is still quadratic.
    """
    docs = deduplicate_by_doc_id(docs.select("doc_id", "text"))
    similarity = _JaccardSimilarity.of(shingle_words, threshold)
    components = scratch_table(_find_components(docs, similarity))
    sets = scratch_table(
        components.filter(F.col("n_shingles") > 0)
        .groupBy("digest", F.col("component_id").alias("block"), "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    load = F.sum(F.col("n_shingles") + _LOAD_PER_DOCUMENT)
    blocks = sets.groupBy("block").agg(
        F.count("*").alias("n_rows"), _chunk_count(load).alias("chunks")
    )
    members = broadcast_or_salted_join(
        sets, scratch_table(blocks.filter(F.col("n_rows") > 1)), "block", "doc_id"
    )
    partner = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    assignments = scratch_table(
        members.select(
            "*", _assign_chunk(F.col("chunks")).alias("chunk"), partner.alias("partner")
        )
    )
    tiles = join_texts(assignments, docs).groupBy(
        "block", F.least("chunk", "partner"), F.greatest("chunk", "partner")
    )
    similar_counts = tiles.applyInArrow(
        lambda tile: similarity.count(tile), "digest binary, n_links bigint"
    )

    identical_counts = sets.select(
        "digest", (F.col("copies") - 1).alias("n_links"), "copies"
    )
    counts = identical_counts.unionByName(
        similar_counts, allowMissingColumns=True
    ).groupBy("digest")
    totals = scratch_table(
        counts.agg(F.sum("n_links").alias("n_links"), F.sum("copies").alias("n_rows"))
    )
    return (
        broadcast_or_salted_join(components, totals, "digest", "doc_id", "left")
        .drop("digest", "n_rows")
        .fillna(0, ["n_links"])
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each `find_near_duplicates` component, plus all rows with a null id."""
    unique_docs = deduplicate_by_doc_id(docs)
    similarity = _JaccardSimilarity.of(shingle_words, threshold)
    duplicate_ids = (
        _find_components(unique_docs, similarity)
        .filter(F.col("doc_id") != F.col("component_id"))
        .select("doc_id")
    )
    return exclude_doc_ids(unique_docs, scratch_table(duplicate_ids)).union(
        docs.filter(F.col("doc_id").isNull())
    )
