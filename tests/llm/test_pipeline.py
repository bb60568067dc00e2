from collections import Counter

import pytest

import corpus_pipeline
from reelwright.llm.tables import SCHEMAS
from reelwright.llm.token_shards import read_token_shards
from reelwright.runtime import create_literal_df, scratch_table
from tests.llm.corpora import frame, random_text

BENCHMARK_ITEM = random_text(1000, 30)
CLEAN_DOCS = {doc_id: random_text(doc_id, 150 + doc_id) for doc_id in range(30)} | {
    30: random_text(30, 50_000)
}
# Synthetic low-quality, duplicate and contaminated documents that the stages should filter out.
LOW_QUALITY_DOCS = {doc_id: "WIN!!! $$$ " * doc_id for doc_id in range(100, 112)} | {
    112: None,
    113: "",
}
DUPLICATE_DOCS = {200: CLEAN_DOCS[3], 201: CLEAN_DOCS[4] + " and a little more"}
CONTAMINATED_DOCS = {
    300: f"{random_text(300, 70)} {BENCHMARK_ITEM} {random_text(301, 70)}"
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS
    documents = [
        (doc_id, text, None, (None, "a", "b")[doc_id % 3], None)
        for doc_id, text in texts.items()
    ]
    tables = {
        "documents": [
            *documents,
            documents[0],
            (None, random_text(400, 160), "en", "a", 1),
        ],
        "labels": [
            (doc_id, int(doc_id in CLEAN_DOCS), None)
            for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
            if doc_id % 4 != 3
        ],
        "benchmark": [(1, BENCHMARK_ITEM), (None, None)],
    }
    for name, rows in tables.items():
        create_literal_df(spark, rows, SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_filters_expected_rows_and_preserves_schema(spark, corpus_dir):
    docs = frame(
        spark,
        spark.read.parquet(f"{corpus_dir}/documents.parquet").collect(),
        SCHEMAS["documents"],
    )
    input_dtypes = docs.dtypes
    id_counts_per_stage = [Counter(row.doc_id for row in docs.collect())]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = scratch_table(stage(spark, docs, corpus_dir))
        id_counts_per_stage.append(Counter(row.doc_id for row in docs.collect()))
    raw, filtered, deduplicated, decontaminated, mixed, written = id_counts_per_stage
    assert set(raw - filtered) == LOW_QUALITY_DOCS.keys()
    assert filtered - deduplicated == Counter([0, *DUPLICATE_DOCS])
    assert set(
        deduplicated - decontaminated
    ) == CONTAMINATED_DOCS.keys() and decontaminated == Counter([*CLEAN_DOCS, None])
    assert (
        mixed.keys() <= CLEAN_DOCS.keys()
        and max(mixed.values()) == 2
        and written == mixed
    )


def test_end_to_end_run_writes_contiguous_shards(spark, sample_dir, out_dir):
    rows = corpus_pipeline.run(spark, sample_dir, out_dir).orderBy("start").collect()
    assert [row.doc_id for row in rows] == sorted(row.doc_id for row in rows)
    assert [row.start for row in rows] == [
        0,
        *(row.start + row.n_tokens for row in rows[:-1]),
    ]
    assert read_token_shards(spark, out_dir).count() == len(rows)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, corpus_dir, name, stage):
    assert stage(spark, frame(spark, [], SCHEMAS["documents"]), corpus_dir).isEmpty()
