"""Tests for the per-document reports on tables with null or duplicate IDs. All texts are synthetic."""

from collections import Counter
from hashlib import sha256

from reelwright.llm import queries
from reelwright.llm.tables import SCHEMAS

BENCHMARK_ITEM = (
    "which of the seven harbour towers was rebuilt after the great salt storm"
)


def write_corpus(spark, data_dir, documents):
    tables = {
        "documents": [(*row, None, None, None) for row in documents],
        "benchmark": [(1, BENCHMARK_ITEM)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_exact_dedup_reports_each_input_row_once_with_its_digest(spark, tmp_path):
    documents = [(1, "a b")] * 3 + [
        (2, "ab"),
        (3, "lone"),
        (3, "lone too"),
        (None, "a b"),
        (4, None),
    ]
    report = queries.exact_dedup(spark, write_corpus(spark, tmp_path, documents))

    expected = [(1, 1, 5, True, "ab")] * 3 + [
        (2, 1, 5, False, "ab"),
        (3, 3, 1, True, "lone"),
        (3, 3, 1, True, "lonetoo"),
        (None, 1, 5, False, "ab"),
        (4, 4, 1, True, ""),
    ]
    assert report.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert Counter(map(tuple, report.collect())) == Counter(
        (*fields, sha256(text.encode()).hexdigest()) for *fields, text in expected
    )


def test_decontamination_flags_contaminated_document_with_null_id(spark, tmp_path):
    documents = [
        (None, f"they asked {BENCHMARK_ITEM} and left"),
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (2, "nothing to see"),
        (3, None),
    ]
    report = queries.decontamination(spark, write_corpus(spark, tmp_path, documents))

    flag_counts = Counter((row.doc_id, row.contaminated) for row in report.collect())
    assert flag_counts == {(None, True): 1, (1, True): 2, (2, False): 1, (3, False): 1}
