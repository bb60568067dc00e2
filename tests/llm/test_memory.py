import mmap
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelwright.llm import (
    decontamination,
    jaccard,
    quality,
    shingles,
    token_shards,
    tokenising,
    words,
)
from reelwright.llm.grammar import compress
from reelwright.llm.memory import ARROW_BATCH_BYTES_KEY, small_batches
from reelwright.llm.tokenising import TextEncoder
from reelwright.llm.words import slices
from tests.helpers import allocating_under, settings
from tests.llm.corpora import frame, random_text
from tests.llm.test_token_shards import (
    EDGE_CASE_FRAGMENTS,
    reference_token_ids,
    tokenizer_path,
)

PASSES = {
    "quality": lambda docs, _: quality.score_quality(
        docs, frame(docs.sparkSession, [], "doc_id bigint, quality int")
    ),
    "near_duplicates": lambda docs, _: jaccard.find_near_duplicates(docs),
    "contamination": lambda docs, _: decontamination.find_contamination(
        docs,
        frame(docs.sparkSession, [(1, "no such words")], "item_id bigint, text string"),
    ),
    "token_shards": lambda docs, out_dir: token_shards.write_token_shards(
        docs, out_dir, tokenizer_path()
    ),
}


@pytest.fixture
def encoder():
    return TextEncoder(Path(tokenizer_path()).read_text("utf-8"))


@pytest.mark.parametrize("name", PASSES)
def test_large_partition_is_split_into_small_arrow_batches(
    spark, name, out_dir, tmp_path, monkeypatch
):
    log_path = tmp_path / "batches"
    text = random_text(0, 4000)

    def logged_slices(batches, *args):
        for batch in batches:
            with log_path.open("a") as file:
                print(batch.nbytes, file=file)
            yield from slices([batch], *args)

    for module in (decontamination, jaccard, quality, shingles, token_shards):
        monkeypatch.setattr(module, "slices", logged_slices)
    docs = spark.range(0, 300, 1, 1).select(
        F.col("id").alias("doc_id"), F.lit(text).alias("text")
    )
    PASSES[name](docs, out_dir)
    batch_sizes = [int(size) for size in log_path.read_text().split()]
    assert (
        max(batch_sizes) < 2**22 + 2 * len(text) < 300 * len(text) <= sum(batch_sizes)
    )
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None


def test_small_batches_restores_session_config(spark):
    with pytest.raises(ZeroDivisionError), small_batches(spark):
        raise ZeroDivisionError
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None
    with settings(spark, {ARROW_BATCH_BYTES_KEY: "1m"}):
        with small_batches(spark):
            assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "1m"
        assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "1m"


@pytest.mark.parametrize(
    "allocate", [np.ones, lambda size: pa.repeat(1.0, size)], ids=["numpy", "arrow"]
)
def test_freed_memory_is_released_to_os_after_last_slice(allocate):
    def get_rss_bytes():
        return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

    pool_backend = pa.default_memory_pool().backend_name
    for _ in slices([pa.record_batch({"text": ["one", None]})]):
        # Keep a few buffers alive, as a worker would, so the allocator can't simply shrink its heap.
        live_buffers = [allocate(2**13) for _ in range(2048)][255::256]
        rss_before_release = get_rss_bytes()
    assert rss_before_release - get_rss_bytes() > 2**26
    assert all(np.asarray(values).sum() == 2**13 for values in live_buffers)
    assert pa.default_memory_pool().backend_name == pool_backend


def test_encoding_full_shard_stays_within_memory_limit(encoder):
    texts = pa.array([random_text(0, 4000)] * 168)
    with allocating_under(28):
        ids, _ = encoder.encode(texts)
    assert np.array_equal(
        ids, np.tile(reference_token_ids([random_text(0, 4000)])[0][:-1], 168)
    )


def test_decoding_full_shard_stays_within_memory_limit():
    ids = np.random.default_rng(0).zipf(1.3, 1_600_000) % 50_000
    grammar = compress(ids, 50_000)
    with allocating_under(32):
        decoded = grammar.decode(0, len(ids))
    assert np.array_equal(decoded, ids)


@pytest.mark.parametrize("size", [1, 2, 3, 7])
def test_block_and_chunk_boundaries_do_not_affect_token_ids(encoder, size, monkeypatch):
    monkeypatch.setattr(tokenising, "_BYTES_PER_BLOCK", size)
    monkeypatch.setattr(tokenising, "_PIECES_PER_CHUNK", 10 * size)
    monkeypatch.setattr(words, "_RUNS_PER_BLOCK", size)
    rng = np.random.default_rng(size)
    for _ in range(20):
        texts = [
            None,
            *(
                "".join(
                    EDGE_CASE_FRAGMENTS[i]
                    for i in rng.integers(len(EDGE_CASE_FRAGMENTS), size=n)
                )
                for n in (9, 0, 1, 40)
            ),
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        assert np.array_equal(
            np.insert(ids, offsets[1:], 0), np.concatenate(reference_token_ids(texts))
        )
