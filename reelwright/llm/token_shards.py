"""Grammar-compressed token shards with random access: any range can be read without decompressing the rest.

The output folder holds two Parquet tables, so it can be stored on any file system that Spark supports.

`shards` has one row per shard of consecutive documents: its `part` (output partition), the `offset`
of its first token within that part, `n_tokens`, the per-document `doc_ids` and `doc_tokens`, and its
grammar: `terminals`, plus `rules`, `lengths` and `symbols` as little-endian unsigned integers.
`parts` is written last and stores each part's `origin`: the total token count of all preceding parts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.llm.frames import with_exclusive_prefix_sums, integer_divide
from reelwright.llm.grammar import Grammar, compress, symbol_dtype
from reelwright.llm.memory import release_freed_memory, small_batches
from reelwright.llm.tokenising import TextEncoder
from reelwright.llm.words import sizes_to_offsets, slices

_SHARDS_SCHEMA = (
    "part bigint, offset bigint, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>, "
    "terminals bigint, rules binary, lengths binary, symbols binary"
)
_PARTS_SCHEMA = "part bigint, origin bigint"
_PARTS_PER_SECTION = 4096

# Each row holds an entire shard, so keep row groups small and check their size after every row.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def _get_cached_encoder(tokenizer: Broadcast) -> TextEncoder:
    """Cache the encoder on the Python worker's copy of the broadcast, so its word cache is reused across tasks."""
    worker_state = tokenizer.value
    if "encoder" not in worker_state:
        worker_state["encoder"] = TextEncoder(worker_state["definition"])
    return worker_state["encoder"]


def _encode_shards(
    tokenizer: Broadcast,
    end_id: int,
    shard_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = _get_cached_encoder(tokenizer)
    offset = 0
    for batch in slices(batches, shard_bytes):
        ids, doc_offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, doc_offsets[1:], end_id)
        grammar = compress(ids, int(ids.max()) + 1)
        yield pa.record_batch(
            {
                "part": batch["part"][:1],
                "offset": [offset],
                "n_tokens": [len(ids)],
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "doc_tokens": [np.diff(doc_offsets) + 1],
                "terminals": [grammar.terminals],
                "rules": [grammar.rules.tobytes()],
                "lengths": [grammar.lengths.tobytes()],
                "symbols": [grammar.symbols.tobytes()],
            }
        )
        offset += len(ids)


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    shard_bytes: int = 2**22,
) -> None:
    """Tokenize each text, append `end_id`, and write the token ids to a new `folder` in ascending `doc_id` order.

    `tokenizer_path` points to a `tokenizers` JSON definition and only needs to exist on the driver.
    Each shard holds whole documents, up to about `shard_bytes` of text, and has its own grammar.

    Rows are not deduplicated, so a document upsampled by a data mix is written once per copy. Rows that
    share an id are ordered by text hash, and null ids sort last. A null or empty text produces only
    `end_id`. An empty input produces a folder that reads back as empty.
    """
    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    sorted_docs = (
        docs.select("doc_id", "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )
    encode = partial(_encode_shards, tokenizer, end_id, shard_bytes)
    shards = sorted_docs.withColumn(
        "part", F.spark_partition_id().cast("long")
    ).mapInArrow(encode, _SHARDS_SCHEMA)
    with small_batches(docs.sparkSession, shard_bytes):
        shards.write.options(**_PARQUET_OPTIONS).parquet(f"{folder}/shards")

    written_shards = docs.sparkSession.read.schema(_SHARDS_SCHEMA).parquet(
        f"{folder}/shards"
    )
    part_sizes = written_shards.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    section = integer_divide("part", _PARTS_PER_SECTION)
    parts = with_exclusive_prefix_sums(
        part_sizes, [], section, ["part"], {"origin": F.col("n_tokens")}
    )
    parts.select("part", "origin").write.parquet(f"{folder}/parts")


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    # The parts table has one row per write task, which bounds the broadcast size.
    parts = F.broadcast(spark.read.schema(_PARTS_SCHEMA).parquet(f"{folder}/parts"))
    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{folder}/shards")
    return shards.join(parts, "part").withColumn(
        "start", F.col("origin") + F.col("offset")
    )


def _deserialize_shards(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row_index in range(len(batch)):
            (shard,) = batch.slice(row_index, 1).to_pylist()
            terminals, lengths = shard["terminals"], np.frombuffer(
                shard["lengths"], "<u4"
            )
            rules, symbols = (
                np.frombuffer(shard[name], symbol_dtype(terminals))
                for name in ("rules", "symbols")
            )
            yield shard, Grammar(terminals, rules.reshape(-1, 2), lengths, symbols)
    release_freed_memory()


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per written document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` is a binary column of little-endian unsigned 32-bit integers.
    """

    def decode_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _deserialize_shards(batches):
            ids = grammar.decode(0, shard["n_tokens"])
            offsets = sizes_to_offsets(shard["doc_tokens"])
            buffers = [
                None,
                pa.py_buffer((offsets * ids.itemsize).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                    "start": shard["start"] + offsets[:-1],
                    "n_tokens": shard["doc_tokens"],
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(offsets) - 1, buffers
                    ),
                }
            )

    return _read_shards(spark, folder).mapInArrow(
        decode_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def read_token_range(
    spark: SparkSession, folder: str, first: int, stop: int
) -> DataFrame:
    """Return the token ids at positions [`first`, `stop`), as one row of `start` and `ids` per overlapping shard."""

    def decode_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _deserialize_shards(batches):
            start = max(first, shard["start"])
            ids = grammar.decode(
                start - shard["start"], min(stop - shard["start"], shard["n_tokens"])
            )
            yield pa.record_batch({"start": [start], "ids": [ids.tobytes()]})

    overlaps = F.greatest("start", F.lit(first)) < F.least(
        F.col("start") + F.col("n_tokens"), F.lit(stop)
    )
    shards = _read_shards(spark, folder).filter(overlaps)
    # Find the required parts from the small metadata columns, so that Parquet statistics can prune the other files.
    min_part, max_part = shards.agg(F.min("part"), F.max("part")).first()
    return shards.filter(F.col("part").between(min_part, max_part)).mapInArrow(
        decode_ranges, "start bigint, ids binary"
    )
