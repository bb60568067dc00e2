import zlib

import pytest
from pyspark.sql import functions as F

from reelwright.llm import queries
from reelwright.llm.quality import fit_ranker, score_quality
from reelwright.llm.tables import read_table
from tests.helpers import read_records, collect_dicts, collect_sorted_tuples
from tests.llm.corpora import frame, random_words, random_text

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_classifier_is_accurate_on_holdout_set_without_label_leakage(
    spark, sample_dir, tmp_path
):
    true_labels = {
        label["doc_id"]: label["quality"]
        for label in read_records(sample_dir, "labels")
    }
    result = queries.quality_classifier(spark, sample_dir)
    rows = collect_dicts(result)
    assert len(rows) == len(read_records(sample_dir, "documents"))
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    holdout_rows = [
        row for row in rows if row["held_out"] and row["doc_id"] in true_labels
    ]
    assert sum(
        row["predicted"] == true_labels[row["doc_id"]] for row in holdout_rows
    ) >= 0.95 * len(holdout_rows)

    is_holdout = F.col("doc_id").isin([row["doc_id"] for row in holdout_rows])
    flipped_label = F.when(is_holdout, 1 - F.col("quality")).otherwise(F.col("quality"))
    read_table(spark, sample_dir, "labels").withColumn(
        "quality", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, sample_dir, "documents").select("doc_id", "text").repartition(
        3
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_tuples(
        queries.quality_classifier(spark, str(tmp_path))
    ) == collect_sorted_tuples(result)


def test_rejects_requested_fraction_of_corpus(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scored = score_quality(docs, labels, reject_share=0.4, max_per_label=30)
    assert scored.agg(F.avg("predicted")).first()[0] == pytest.approx(0.6, abs=0.01)


def test_ranker_learns_quality_order_from_pairwise_preferences(spark):
    def make_noisy_text(doc_id):
        # Synthetic text with noise appended to between zero and four of every five words.
        return " ".join(
            word + "###" * (i % 5 < doc_id % 5)
            for i, word in enumerate(random_words(doc_id, 100))
        )

    docs = frame(spark, [(doc_id, make_noisy_text(doc_id)) for doc_id in range(300)])
    pairs = [(doc_id, doc_id + 1) for doc_id in range(200) if doc_id % 5 < 4] + [
        (None, 1),
        (0, 999),
    ]
    ranker = fit_ranker(docs, frame(spark, pairs, "better_id bigint, worse_id bigint"))
    strength_by_id = dict(collect_sorted_tuples(ranker.strengths(docs)))
    assert all(
        strength_by_id[doc_id] > strength_by_id[doc_id + 1]
        for doc_id in range(200, 300)
        if doc_id % 5 < 4
    )


def test_handles_nulls_duplicate_rows_and_long_text(spark):
    rows = [
        (doc_id, random_text(doc_id, 80) if doc_id % 2 else "BUY!!! " * (doc_id + 30))
        for doc_id in range(40)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(40)] + [
        (None, 0),
        (41, None),
        (999, 0),
        (1, 1),
    ]
    rows += [
        (41, None),
        (42, ""),
        (43, random_text(1, 300_000)),
        rows[1],
        (None, rows[0][1]),
    ]
    scored = collect_dicts(
        score_quality(frame(spark, rows), frame(spark, labels, LABELS_SCHEMA))
    )
    score_by_id = {row["doc_id"]: row["score"] for row in scored}
    assert (
        len(scored) == len(rows)
        and 0 <= score_by_id[41] == score_by_id[42] <= 1
        and score_by_id[None] == score_by_id[0]
    )
    assert all(
        (score_by_id[doc_id] >= 0.3) == doc_id % 2 for doc_id in (*range(40), 43)
    )


def test_accepts_all_documents_when_training_data_has_one_class(spark):
    scored = score_quality(
        frame(spark, [(1, "a"), (2, None)]),
        frame(spark, [(1, 0), (3, 1)], LABELS_SCHEMA),
    )
    assert collect_sorted_tuples(scored.select("doc_id", "predicted")) == [
        (1, 1),
        (2, 1),
    ]
