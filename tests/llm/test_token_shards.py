import os
import zlib
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelwright.llm import queries, token_shards, tokenising
from reelwright.llm.grammar import compress
from reelwright.llm.token_shards import (
    read_token_range,
    read_token_shards,
    write_token_shards,
)
from reelwright.llm.tokenising import TextEncoder
from tests import helpers
from tests.llm.corpora import frame, random_text

EDGE_CASE_FRAGMENTS = [
    *"aZ9 \n\t\r.,'!<|>é×÷ßЖλ中😀\xa0\x85 \x00\x1c",
    " the",
    "'s",
    "'ll",
    "\n\n",
    "  ",
    "<|endoftext|>",
    "é",
]


def tokenizer_path(name=queries.TOKENIZER_NAME):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def encoders(name=queries.TOKENIZER_NAME):
    return Tokenizer.from_file(tokenizer_path(name)), TextEncoder(
        Path(tokenizer_path(name)).read_text("utf-8")
    )


def reference_token_ids(texts):
    encodings = encoders()[0].encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 0], "<u4") for encoding in encodings]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text())
)
@pytest.mark.parametrize("name", [queries.TOKENIZER_NAME, "word_bpe_49k.json"])
def test_text_encoder_matches_reference_tokenizer(name, texts):
    tokenizer, encoder = encoders(name)
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.lists(st.integers(0, 3), max_size=5), st.integers(1, 40))),
    st.sampled_from([4, 70_000]),
    st.data(),
)
def test_grammar_decodes_any_range_to_original_ids(runs, n_terminals, data):
    ids = np.array(
        [
            n_terminals - 1 - value
            for pattern, repeats in runs
            for value in pattern * repeats
        ],
        np.uint32,
    )
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    grammar = compress(ids, n_terminals)
    assert grammar.decode(0, len(ids)).tolist() == ids.tolist()
    assert grammar.decode(start, stop).tolist() == ids[start:stop].tolist()


def test_compress_nests_rules_and_respects_symbol_limit():
    assert len(compress(np.tile([1, 2, 3, 4, 4, 4], 10_000), 5).symbols) < 20
    ids = np.tile(np.random.default_rng(0).integers(57_000, size=20_000), 8)
    grammar = compress(ids, 57_000)
    assert len(grammar.rules) <= 2**16 - 57_000 and np.array_equal(
        grammar.decode(0, len(ids)), ids
    )


def test_sample_corpus_round_trip_matches_reference_tokenizer(
    spark, sample_dir, out_dir
):
    docs = sorted(
        helpers.read_records(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    ids = reference_token_ids(doc["text"] for doc in docs)
    starts = list(accumulate(map(len, ids), initial=0))
    expected = [
        (doc["doc_id"], start, len(tokens), zlib.crc32(tokens))
        for doc, start, tokens in zip(docs, starts, ids)
    ]
    assert (
        helpers.collect_sorted_tuples(queries.token_shards(spark, sample_dir, out_dir))
        == expected
    )
    assert (
        sum(file.stat().st_size for file in Path(out_dir).rglob("*.parquet"))
        < 0.75 * 2 * starts[-1]
    )


def test_handles_nulls_duplicate_rows_long_text_and_random_access(spark, out_dir):
    rows = [
        (-1, None),
        (0, ""),
        *((doc_id // 2, random_text(doc_id // 2, 300)) for doc_id in range(2, 60)),
    ]
    rows += [(70, random_text(1, 100_000)), (None, "last")]
    with helpers.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_shards(
            frame(spark, rows[::-1]), out_dir, tokenizer_path(), shard_bytes=5000
        )
    ids = reference_token_ids(text for _, text in rows)
    written = read_token_shards(spark, out_dir).orderBy("start").collect()
    assert [(row.doc_id, row.ids) for row in written] == [
        (row[0], tokens.tobytes()) for row, tokens in zip(rows, ids)
    ]
    assert [row.start for row in written] == list(
        accumulate(map(len, ids[:-1]), initial=0)
    )
    for start, stop in ((1234, 23_456), (90_000, 90_001), (10**9, 10**10)):
        segments = helpers.collect_sorted_tuples(
            read_token_range(spark, out_dir, start, stop)
        )
        assert (
            b"".join(token_bytes for _, token_bytes in segments)
            == np.concatenate(ids)[start:stop].tobytes()
        )


def test_worker_reuses_encoder_across_tasks(spark, out_dir, tmp_path, monkeypatch):
    log_path = tmp_path / "workers"
    n_tasks = 8 * spark.sparkContext.defaultParallelism

    def logged_encoder(tokenizer_json):
        with log_path.open("a") as file:
            print(os.getpid(), file=file)
        return TextEncoder(tokenizer_json)

    monkeypatch.setattr(token_shards, "TextEncoder", logged_encoder)
    rows = [(doc_id, random_text(doc_id, 30)) for doc_id in range(4 * n_tasks)]
    shuffle_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": str(n_tasks),
    }
    with helpers.settings(spark, shuffle_conf):
        write_token_shards(frame(spark, rows), out_dir, tokenizer_path())
    worker_pids = log_path.read_text().split()
    assert len(worker_pids) == len(set(worker_pids)) < n_tasks
    written = read_token_shards(spark, out_dir).orderBy("start").collect()
    assert [row.ids for row in written] == [
        tokens.tobytes() for tokens in reference_token_ids(text for _, text in rows)
    ]


def test_each_write_uses_its_own_tokenizer(spark, tmp_path):
    rows = [(doc_id, random_text(doc_id, 30)) for doc_id in range(40)]
    for name in (queries.TOKENIZER_NAME, "word_bpe_49k.json"):
        with helpers.settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            write_token_shards(
                frame(spark, rows), str(tmp_path / name), tokenizer_path(name)
            )
        written = (
            read_token_shards(spark, str(tmp_path / name)).orderBy("start").collect()
        )
        expected = [
            [*encoders(name)[0].encode(text, add_special_tokens=False).ids, 0]
            for _, text in rows
        ]
        assert [np.frombuffer(row.ids, "<u4").tolist() for row in written] == expected


def test_encoder_cache_size_is_bounded_across_calls(monkeypatch):
    monkeypatch.setattr(tokenising, "_MAX_REMEMBERED", 50)
    encoder = TextEncoder(Path(tokenizer_path()).read_text("utf-8"))
    for start in range(0, 200, 10):
        text = " ".join(
            f"{number} and wörd{'s' * (number % 7)}"
            for number in range(start, start + 20)
        )
        ids, _ = encoder.encode(pa.array([text]))
        assert [*ids.tolist(), 0] == reference_token_ids([text])[0].tolist()
        assert len(encoder._pieces) <= 50
