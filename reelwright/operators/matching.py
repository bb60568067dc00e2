"""Exact top-k similarity joins.

Pairs are scored inside tasks, which emit only the top matches for each query. As with a regular
join, there are two strategies: a small set of queries is broadcast to a scan of the items,
and anything larger is shuffled into tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwright.functions.numbers import desc_by_score
from reelwright.operators.blocks import (
    VECTOR_COLUMNS,
    EmbedFn,
    VectorBlock,
    top_k_in_block,
    merge_top_k,
)
from reelwright.operators.ranking import top_k
from reelwright.runtime import (
    MAX_BROADCAST_BYTES,
    RollingTable,
    broadcast_if_small,
    collect_if_small,
    slice_batches,
    materialise,
    release_shuffles,
    shuffle_partitions,
)

DEFAULT_LEXICAL_WEIGHT = 0.5

# A vector has at most one entry per vocabulary term and dimension, about 60 KB by default, so
# these row limits bound the memory used by a broadcast and by a tile.
MAX_BROADCAST_QUERIES = 4096
TILE_ROWS = 4096
_TERMS_PER_ROW = 256
_VECTORS_PER_ROW = 4
_ITEM_BATCH_SIZE = 2048

# Below these sizes, the disk savings aren't worth the additional jobs.
MANY_ITEMS = 50_000
MIN_WAVE_ROWS = 400_000

RowIndices = np.ndarray


class ShuffleWaves:
    """Keeps a search's disk usage proportional to its item count, regardless of tile replication.

    Tiles are shuffled in waves of about one row per item. After each wave, only the running top
    matches are retained. A large search with `keywords_only` also packs more short vectors into each tile.
    """

    def __init__(self, n_items: int, keywords_only: bool = False) -> None:
        self.n_items = n_items
        self.is_large = n_items >= MANY_ITEMS
        self.room = _keyword_vector_cost() if keywords_only and self.is_large else 1
        self._best = RollingTable()

    def split(self, tiled_df: DataFrame) -> Iterator[DataFrame]:
        """Return one DataFrame per wave. A tile is never split across waves."""
        n_waves = (
            1 + tiled_df.count() // max(self.n_items, MIN_WAVE_ROWS)
            if self.is_large
            else 1
        )
        return (
            tiled_df.filter(F.pmod("tile", F.lit(n_waves)) == wave)
            for wave in range(n_waves)
        )

    def keep(self, top_matches: DataFrame) -> DataFrame:
        """Overwrite the stored result with `top_matches` and, for a large search, release the shuffle files."""
        stored_df = self._best.replace(top_matches)
        if self.is_large:
            release_shuffles(top_matches.sparkSession)
        return stored_df


@dataclass(frozen=True)
class _Scorer:
    """Per-task top-k scoring, configured with the query and item columns to output."""

    k: int
    key: Sequence[str]
    item_columns: Sequence[str] = ("id",)
    lexical_weights: Sequence[float] = (DEFAULT_LEXICAL_WEIGHT,)
    queries_are_items: bool = False
    positive: bool = False
    embed: EmbedFn | None = None

    def schema(self, queries: DataFrame, items: DataFrame) -> StructType:
        fields = [queries.schema[name] for name in self.key] + [
            items.schema[name] for name in self.item_columns
        ]
        return StructType(fields).add("lexical_weight", "double").add("score", "double")

    def run(
        self,
        queries: pa.RecordBatch,
        items: pa.RecordBatch,
        blocks: Sequence[tuple[RowIndices, RowIndices]],
    ) -> Iterator[pa.RecordBatch]:
        """Yield the top-k matches within each block of (query indices, item indices)."""
        blocks = [
            (query_idx, item_idx)
            for query_idx, item_idx in blocks
            if len(query_idx) and len(item_idx)
        ]
        if not blocks:
            return
        ids = items["id"].fill_null(0).to_numpy()
        item_vectors = VectorBlock.of(items, self.embed)
        query_vectors = (
            item_vectors if queries is items else VectorBlock.of(queries, self.embed)
        )
        for weight in self.lexical_weights:
            matches = []
            for query_idx, item_idx in blocks:
                query_block = query_vectors.take(query_idx)
                query_block = (
                    query_block.fused(weight) if self.queries_are_items else query_block
                )
                rows, columns, scores = self._best(
                    query_block,
                    item_vectors,
                    item_idx[np.argsort(ids[item_idx])],
                    weight,
                )
                matches.append((query_idx[rows], columns, scores))
            rows, columns, scores = (
                np.concatenate(part) for part in zip(*matches, strict=True)
            )
            query_keys = queries.select(self.key).take(rows)
            matched_items = items.select(self.item_columns).take(columns)
            yield pa.record_batch(
                [
                    *query_keys.columns,
                    *matched_items.columns,
                    np.full(len(scores), weight),
                    scores,
                ],
                [*self.key, *self.item_columns, "lexical_weight", "score"],
            )

    def _best(
        self,
        queries: VectorBlock,
        items: VectorBlock,
        item_idx: RowIndices,
        weight: float,
    ) -> tuple[RowIndices, RowIndices, np.ndarray]:
        """Return (query row, item row, score) for the top-k items in `item_idx`, copying only one chunk at a time."""
        top_matches = None
        for chunk in np.array_split(item_idx, -(-len(item_idx) // _ITEM_BATCH_SIZE)):
            rows, columns, scores = top_k_in_block(
                queries, items.take(chunk).fused(weight), self.k, self.positive
            )
            chunk_matches = rows, chunk[columns], scores
            top_matches = (
                chunk_matches
                if top_matches is None
                else merge_top_k(
                    *map(np.concatenate, zip(top_matches, chunk_matches)), self.k
                )
            )
        return top_matches


def _group_row_indices(
    keys: pa.Array, rows: RowIndices | None = None
) -> dict[int, RowIndices]:
    """Group row indices by key. The indices come from `rows` if given, otherwise from the positions in `keys`."""
    order = np.argsort(keys.to_numpy(), kind="stable")
    unique_keys, starts = np.unique(keys.to_numpy()[order], return_index=True)
    return dict(
        zip(
            unique_keys.tolist(),
            np.split(order if rows is None else rows[order], starts[1:]),
        )
    )


def _match_by_broadcast(
    query_table: pa.Table, items: DataFrame, scoring: _Scorer, schema: StructType
) -> DataFrame:
    broadcast_queries = items.sparkSession.sparkContext.broadcast(
        query_table.combine_chunks()
    )

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexed_queries = [
            (
                queries,
                _group_row_indices(
                    queries["buckets"].flatten(),
                    queries["buckets"].value_parent_indices().to_numpy(),
                ),
            )
            for queries in broadcast_queries.value.to_batches()
        ]
        for batch in batches:
            items_by_bucket = _group_row_indices(batch["bucket"])
            for queries, queries_by_bucket in indexed_queries:
                blocks = [
                    (queries_by_bucket[bucket], items_by_bucket[bucket])
                    for bucket in queries_by_bucket.keys() & items_by_bucket
                ]
                yield from scoring.run(queries, batch, blocks)

    query_buckets = pc.list_flatten(query_table["buckets"]).unique().to_pylist()
    return items.filter(F.col("bucket").isin(query_buckets)).mapInArrow(
        score_partition, schema
    )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by tile so that no tile spans two batches."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        tiles = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        yield batch.slice(0, last_tile_start)
        remainder = batch.slice(last_tile_start)
    if remainder is not None:
        yield remainder


def _keyword_vector_cost() -> Column:
    """Return a keyword vector's cost as a fraction of a tile row. Denser packing of short vectors reduces replication."""
    return F.least(
        F.lit(1.0),
        F.greatest(F.size("term_ids") / _TERMS_PER_ROW, F.lit(1 / _VECTORS_PER_ROW)),
    )


def _replicate_to_tiles(
    rows: DataFrame, key: Sequence[str], row_cost: Column | int = 1
) -> DataFrame:
    """Replicate each row to every `tile` in which it is a query or an item.

    Each bucket is a grid, with queries hash-partitioned across its rows and items across its
    columns. Most buckets are a single cell; a large one is spread over many tasks.
    """
    grid_sizes = rows.groupBy("bucket").agg(
        F.ceil(F.sum(F.col("is_query").cast("int") * row_cost) / TILE_ROWS).alias(
            "height"
        ),
        F.ceil(F.sum(F.col("is_item").cast("int") * row_cost) / TILE_ROWS).alias(
            "width"
        ),
    )
    return (
        rows.join(
            broadcast_if_small(grid_sizes.filter("height > 1 OR width > 1")),
            "bucket",
            "left",
        )
        .withColumns(
            {
                "height": F.expr("greatest(height, 1)"),
                "width": F.expr("greatest(width, 1)"),
            }
        )
        .withColumns(
            {
                "y": F.pmod(F.xxhash64(*key), "height"),
                "x": F.pmod(F.xxhash64("id"), "width"),
            }
        )
        .withColumn(
            "across",
            F.expr("IF(is_query, sequence(y * width, (y + 1) * width - 1), array())"),
        )
        .withColumn(
            "down",
            F.expr("IF(is_item, sequence(x, height * width - 1, width), array())"),
        )
        .withColumn("cell", F.explode(F.array_union("across", "down")))
        .withColumn("is_query", F.expr("is_query AND cell DIV width = y"))
        .withColumn("is_item", F.expr("is_item AND cell % width = x"))
        .withColumn("tile", F.xxhash64("bucket", "cell"))
    )


def _in_tiles(rows: DataFrame, scoring: _Scorer) -> DataFrame:
    """Score the `is_query` rows of each tile against its `is_item` rows."""

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(slice_batches(batches)):
            is_query, is_item = (
                batch[role].to_numpy(zero_copy_only=False)
                for role in ("is_query", "is_item")
            )
            multi_row_tiles = (
                tile
                for tile in _group_row_indices(batch["tile"]).values()
                if len(tile) > 1
            )
            yield from scoring.run(
                batch,
                batch,
                [
                    (tile[is_query[tile]], tile[is_item[tile]])
                    for tile in multi_row_tiles
                ],
            )

    # Scoring is far more expensive than the data size suggests, so partitions must not be coalesced by size.
    return (
        rows.select(
            "tile",
            "is_query",
            "is_item",
            *scoring.key,
            *scoring.item_columns,
            *get_vector_columns(rows),
        )
        .repartition(shuffle_partitions(rows.sparkSession), "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(score_partition, scoring.schema(rows, rows))
    )


def get_vector_columns(rows: DataFrame) -> list[str]:
    """Return the names of the vector columns present in `rows`."""
    return [name for name in VECTOR_COLUMNS if name in rows.columns]


def find_top_k_matches(
    queries: DataFrame,
    key: Sequence[str],
    items: DataFrame,
    k: int,
    skip: int = 0,
    passthrough_columns: Sequence[str] = (),
    lexical_weights: Sequence[float] = (DEFAULT_LEXICAL_WEIGHT,),
    queries_are_items: bool = False,
    embed: EmbedFn | None = None,
) -> DataFrame:
    """Return the top `k` items per query and lexical weight, after skipping the first `skip`.

    The result has the `key` columns, id, `passthrough_columns`, lexical_weight, score and rank.
    `queries` must be unique on `key` and `items` on the bigint `id`. The score is the query's dot
    product with the item's fused unit vector; with `queries_are_items` the query is fused too.
    If items have an integer `bucket`, each query is compared only with items in its `buckets` list.
    """
    if "bucket" not in items.columns:
        queries = queries.withColumn("buckets", F.lit([0]))
        items = items.withColumn("bucket", F.lit(0))
    scoring = _Scorer(
        skip + k,
        list(key),
        ["id", *passthrough_columns],
        lexical_weights,
        queries_are_items,
        embed=embed,
    )
    queries = queries.select("buckets", *key, *get_vector_columns(items))
    items = items.select("bucket", *scoring.item_columns, *get_vector_columns(items))
    query_table = collect_if_small(queries, MAX_BROADCAST_QUERIES)
    if query_table is not None and query_table.nbytes <= MAX_BROADCAST_BYTES:
        matches = _match_by_broadcast(
            query_table, items, scoring, scoring.schema(queries, items)
        )
    else:
        bucketed_queries = as_queries(
            materialise(queries).withColumn("bucket", F.explode("buckets"))
        )
        matches = _in_tiles(
            _replicate_to_tiles(
                bucketed_queries.unionByName(as_items(items), allowMissingColumns=True),
                key,
            ),
            scoring,
        )
    return top_k(
        matches,
        k,
        [desc_by_score(F.col("score")), "id"],
        [*key, "lexical_weight"],
        skip,
    )


def _rank_neighbours(matches: DataFrame, k: int) -> DataFrame:
    pairs = (
        matches.select(
            F.col("query_id").alias("id"), F.col("id").alias("similar_id"), "score"
        )
        .repartition("id")
        .groupBy("id", "similar_id")
        .agg(F.max("score").alias("score"))
    )
    ranked_df = top_k(pairs, k, [desc_by_score(F.col("score")), "similar_id"], ["id"])
    return ranked_df.select("id", "rank", "similar_id", "score")


def find_exact_neighbours(
    query_items: DataFrame,
    items: DataFrame,
    k: int,
    positive: bool = False,
    embed: EmbedFn | None = None,
) -> DataFrame:
    """Return (id, rank, similar_id, score) for each query item's `k` nearest other `items` by cosine similarity."""
    queries = query_items.withColumnRenamed("id", "query_id")
    matches = find_top_k_matches(
        queries, ["query_id"], items, k + 1, queries_are_items=True, embed=embed
    )
    non_self_matches = matches.filter("query_id <> id")
    return _rank_neighbours(
        non_self_matches.filter("score > 0") if positive else non_self_matches, k
    )


def find_bucket_neighbours(
    rows: DataFrame,
    k: int,
    include_self: bool = False,
    positive: bool = False,
    prior_neighbours: DataFrame | None = None,
    embed: EmbedFn | None = None,
    waves: ShuffleWaves | None = None,
) -> DataFrame:
    """Return (id, rank, similar_id, score) for each item's `k` nearest same-bucket items by cosine similarity.

    `rows` has an item's id and vector once per `bucket`, with its roles in that bucket: `is_query` if
    it searches for matches, `is_item` if it is a candidate. With `positive`, a match must score above 0.
    An earlier result, `prior_neighbours`, is merged with the new matches before ranking. With `waves`,
    the result overwrites the one that `waves` last stored, so `rows` must not read from that result.
    """
    n_candidates = k if include_self else k + 1
    scoring = _Scorer(
        n_candidates,
        ["query_id"],
        queries_are_items=True,
        positive=positive,
        embed=embed,
    )
    tiled_df = _replicate_to_tiles(
        rows.withColumn("query_id", F.col("id")),
        scoring.key,
        waves.room if waves else 1,
    )

    def update_neighbours(neighbours: DataFrame | None, tiles: DataFrame) -> DataFrame:
        matches = _in_tiles(tiles, scoring).select("query_id", "id", "score")
        if neighbours is not None:
            matches = matches.union(neighbours.select("id", "similar_id", "score"))
        return _rank_neighbours(
            matches if include_self else matches.filter("query_id <> id"), k
        )

    if waves is None:
        return update_neighbours(prior_neighbours, tiled_df)
    for wave in waves.split(tiled_df):
        prior_neighbours = waves.keep(update_neighbours(prior_neighbours, wave))
    return prior_neighbours


def as_queries(rows: DataFrame) -> DataFrame:
    """Flag `rows` as queries only."""
    return rows.withColumns({"is_query": F.lit(True), "is_item": F.lit(False)})


def as_items(rows: DataFrame) -> DataFrame:
    """Flag `rows` as candidate items only."""
    return rows.withColumns({"is_query": F.lit(False), "is_item": F.lit(True)})
