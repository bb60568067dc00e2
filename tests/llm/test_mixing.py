from collections import Counter

import pytest

from reelwright.llm import queries
from reelwright.llm.mixing import round_robin_weights, plan_mix
from tests.helpers import read_records, collect_dicts, settings, collect_sorted_tuples
from tests.llm.corpora import frame, random_text, split_words

DOCS_WITH_SOURCE_SCHEMA = "doc_id bigint, text string, source string"


def reference_targets(source_sizes):
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted(source_sizes))
    }
    targets = {}
    while True:
        words_per_weight = (
            1.5 * sum(source_sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if words_per_weight * weight > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            del weights[source]


def test_source_mix_meets_each_source_target(spark, sample_dir):
    docs = {doc["doc_id"]: doc for doc in read_records(sample_dir, "documents")}
    source_sizes = Counter()
    sampled_words = Counter()
    for doc in docs.values():
        source_sizes[doc["source"]] += len(split_words(doc["text"]))
    targets = reference_targets(source_sizes)
    rows = collect_dicts(queries.source_mix(spark, sample_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(docs)
    for row in rows:
        doc = docs[row["doc_id"]]
        assert (row["size"], row["source_size"]) == (
            len(split_words(doc["text"])),
            source_sizes[doc["source"]],
        )
        assert (
            row["target"] == pytest.approx(targets[doc["source"]])
            and 0 <= row["taken"] <= 2 * row["size"]
        )
        sampled_words[doc["source"]] += row["taken"]
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_schedule_has_equal_blocks_maintains_weights_and_is_partition_independent(
    spark,
):
    docs = frame(
        spark,
        [(i, random_text(i, 20 + i % 50), "abc"[i % 3]) for i in range(300)],
        DOCS_WITH_SOURCE_SCHEMA,
    )
    schedule = collect_sorted_tuples(
        plan_mix(docs, round_robin_weights(5, 2, 1), block_words=16).schedule
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_sorted_tuples(
                plan_mix(
                    docs.repartition(5), round_robin_weights(5, 2, 1), block_words=16
                ).schedule
            )
            == schedule
        )

    slot_sizes = Counter()
    source_by_slot = {}
    word_counts = Counter()
    for slot, position, source, doc_id, _, epoch, first_word, n_words in schedule:
        assert (
            position == slot_sizes[slot]
            and source_by_slot.setdefault(slot, source) == source
        )
        slot_sizes[slot] += n_words
        word_counts.update(
            (doc_id, epoch, word) for word in range(first_word, first_word + n_words)
        )
    assert sum(size != 16 for size in slot_sizes.values()) <= 3 and set(
        word_counts.values()
    ) == {1}
    block_counts = Counter()
    for source in source_by_slot.values():
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - block_counts.total() * weight / 8) < 4
            for name, weight in zip("abc", (5, 2, 1))
        )


def test_apply_repeats_documents_according_to_schedule(spark):
    docs = frame(
        spark,
        [(i, random_text(i, 1 + i % 50), "abcde"[i % 5]) for i in range(300)],
        DOCS_WITH_SOURCE_SCHEMA,
    )
    mix = plan_mix(
        docs,
        round_robin_weights(9, 2, 0),
        budget=1.2,
        max_epochs=3,
        block_words=16,
        seed=7,
    )
    expected = Counter(
        {row.doc_id: int(row.taken / row.size + 0.5) for row in mix.taken().collect()}
    )
    assert Counter(row.doc_id for row in mix.apply(docs).collect()) == expected
    assert set(expected.values()) == {0, 1, 2, 3}


def test_handles_nulls_empty_sources_duplicate_rows_and_long_text(spark, either_plan):
    rows = [
        (1, "a b", "Z"),
        (1, "a b", "Z"),
        (2, None, "a"),
        (3, random_text(3, 100_000), "b"),
        (4, "a b c d", None),
    ]
    docs = frame(
        spark,
        [*rows, (4, "a", None), (None, "no id", "b"), (5, "", "b")],
        DOCS_WITH_SOURCE_SCHEMA,
    )
    mix = queries.plan_production_mix(docs)
    assert collect_sorted_tuples(mix.taken()) == [
        (1, "Z", 2, 2, 4.0, 4),
        (2, "a", 0, 0, 0.0, 0),
        (3, "b", 100_000, 100_000, 149_997.0, 149_997),
        (4, None, 4, 4, 8.0, 8),
        (5, "b", 0, 100_000, 149_997.0, 0),
    ]
    mixed = mix.apply(docs)
    assert mixed.columns == docs.columns
    # The second epoch samples just under half of the long text, so its repeat count rounds down to one.
    assert collect_sorted_tuples(mixed.select("doc_id", "text", "source")) == [
        rows[0],
        rows[0],
        rows[3],
        rows[4],
        rows[4],
    ]


def test_empty_input_returns_empty_mix(spark):
    assert (
        queries.plan_production_mix(frame(spark, [], DOCS_WITH_SOURCE_SCHEMA))
        .taken()
        .isEmpty()
    )
