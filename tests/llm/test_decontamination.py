import random
import re

import numpy as np

from reelwright.llm import decontamination, queries
from reelwright.llm.cgk import WalkHasher, calibrated
from reelwright.llm.decontamination import decontaminate, find_contamination
from tests.helpers import read_records, collect_dicts, collect_sorted_tuples
from tests.llm.corpora import apply_random_edits, frame, random_words, random_text

ITEMS_SCHEMA = "item_id bigint, text string"


def min_edit_distance(item, words):
    """Return the minimum edit distance between `item` and any contiguous span of `words`."""
    costs = [0] * (len(words) + 1)
    for i, item_word in enumerate(item, 1):
        prev_costs, costs = costs, [i]
        for j, word in enumerate(words):
            costs.append(
                min(
                    prev_costs[j] + (word != item_word),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return min(costs)


def test_sample_corpus_matches_reference_substring_search(spark, sample_dir):
    def normalise(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    items = {
        item["item_id"]: normalise(item["text"])
        for item in read_records(sample_dir, "benchmark")
    }
    texts = {
        doc["doc_id"]: normalise(doc["text"])
        for doc in read_records(sample_dir, "documents")
    }
    expected = {
        doc_id: ",".join(str(i) for i in sorted(items) if items[i] in text)
        for doc_id, text in texts.items()
    }
    rows = collect_dicts(queries.decontamination(spark, sample_dir))
    assert (
        any(expected.values())
        and {row["doc_id"]: row["item_ids"] for row in rows} == expected
    )
    assert all(row["contaminated"] == bool(row["item_ids"]) for row in rows)


def test_finds_edited_items_at_target_recall_with_correct_edit_distance(
    spark, either_plan
):
    rng = random.Random(0)
    items = {length: random_words(length, length) for length in range(8, 65)}
    docs, expected = [], {}
    for length, item in items.items():
        for extra_edits in (0, 0, 0, 0, 1, 4):
            max_edits = int(length * 0.15)
            prefix = random_words(-len(docs) - 100, len(docs) % 7)
            words = (
                prefix
                + apply_random_edits(item, max_edits + extra_edits, rng)
                + ["end"] * (len(docs) % 2)
            )
            if (distance := min_edit_distance(item, words)) <= max_edits:
                expected[len(docs), length] = distance
            docs.append((len(docs), " ".join(words)))
    benchmark = frame(
        spark,
        [(length, " ".join(item)) for length, item in items.items()],
        ITEMS_SCHEMA,
    )
    actual = {
        (row.doc_id, row.item_id): row.edits
        for row in find_contamination(frame(spark, docs), benchmark).collect()
    }
    assert actual.keys() <= expected.keys() and len(actual) >= 0.98 * len(expected)
    assert all(edits >= expected[pair] for pair, edits in actual.items())
    assert sum(edits == expected[pair] for pair, edits in actual.items()) >= 0.98 * len(
        actual
    )


def test_recall_holds_when_all_edits_are_in_hashed_words(spark):
    # Synthetic 47-word items, each appearing in one document with 7 of its first 32 words replaced.
    rng, items, docs = random.Random(0), [], []
    for item_id in range(1000):
        words, edit_positions = [f"w{item_id}n{pos}" for pos in range(47)], rng.sample(
            range(32), 7
        )
        items.append((item_id, " ".join(words)))
        docs.append(
            (
                item_id,
                " ".join(
                    word + "x" * (pos in edit_positions)
                    for pos, word in enumerate(words)
                ),
            )
        )
    matches = find_contamination(frame(spark, docs), frame(spark, items, ITEMS_SCHEMA))
    assert matches.filter("doc_id = item_id AND edits = 7").count() >= 990


def test_cgk_embedding_preserves_similarity_and_higher_recall_needs_more_walks():
    tokens, unrelated_tokens = np.random.default_rng(0).integers(
        1, 2**64, (2, 49), np.uint64
    )
    embeddings = WalkHasher(48, 200).embed(
        np.stack([tokens[:48], np.delete(tokens, 5), unrelated_tokens[:48]])
    )
    similar_distance, unrelated_distance = (
        (embeddings[..., 0] != embeddings[..., i]).mean() for i in (1, 2)
    )
    assert similar_distance < 0.4 and unrelated_distance > 0.99
    assert calibrated(32, 40, 6, 0.99).walks > calibrated(32, 40, 6, 0.5).walks


def test_handles_nulls_duplicates_formatting_and_extreme_lengths(spark):
    item = "Über den Fluss führt keine Brücke, sagt Anna’s Vater"
    long_item = random_words(1, 200)
    filler = random_text(2, 200_000)
    benchmark = [
        (1, item),
        (1, item),
        (2, None),
        (3, ""),
        (4, "too short"),
        (None, " ".join(long_item)),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "far too short"),
        (4, f"{filler} {item} {item}"),
        (5, " ".join(long_item[40:110])),
    ]
    rows += [
        (None, "ÜBER DEN\nFLUSS FÜHRT KEINE BRÜCKE – sagt Anna's Vater!"),
        (6, item),
        (6, item),
    ]
    rows += [(7, "Über den Fluss führt keine"), (8, "Brücke, sagt Anna’s Vater")]
    assert collect_sorted_tuples(
        find_contamination(
            frame(spark, rows).coalesce(1), frame(spark, benchmark, ITEMS_SCHEMA)
        )
    ) == [
        (3, 4, 0, 1, 3),
        (4, 1, 0, 200_000, 200_010),
        (5, None, 0, 10, 60),
        (6, 1, 0, 0, 10),
        (None, 1, 0, 0, 10),
    ]


def test_short_items_require_exact_match(spark):
    # Synthetic items of one to seven words, each unedited in one document and with its last word changed in another.
    items = {
        length: " ".join(f"w{length}n{pos}" for pos in range(length))
        for length in range(1, 8)
    }
    rows = [(length, f"Before: {item.upper()}") for length, item in items.items()]
    rows += [(-length, f"before {item}x after") for length, item in items.items()]
    docs = frame(spark, rows)
    benchmark = frame(spark, items.items(), ITEMS_SCHEMA)
    matches = collect_sorted_tuples(
        find_contamination(docs, benchmark, max_edit_share=0.3)
    )
    assert matches == [(length, length, 0, 1, 1 + length) for length in items]
    assert {row.doc_id for row in decontaminate(docs, benchmark).collect()} == {
        -length for length in items
    }


def test_finds_items_mid_sentence_in_scripts_without_spaces(spark):
    # The questions and documents are synthetic.
    items = [
        (1, "河上有几座桥？"),
        (2, "コーヒーはどこでのめますか"),
        (3, "แม่น้ำมีสะพานกี่แห่ง"),
    ]
    rows = [
        (1, "请问河上有几座桥？3座"),
        (2, "ではコーヒーはどこでのみますかと聞いた"),
        (3, "ถามว่าแม่น้ำมีสะพานกี่แห่งครับ"),
    ]
    matches = find_contamination(
        frame(spark, [*rows, (4, "河上有几条船？")]), frame(spark, items, ITEMS_SCHEMA)
    )
    assert collect_sorted_tuples(matches.select("doc_id", "item_id", "edits")) == [
        (1, 1, 0),
        (2, 2, 1),
        (3, 3, 0),
    ]


def test_large_benchmark_produces_few_false_positive_candidates(spark, monkeypatch):
    candidate_counts = []
    original_verify = decontamination._verified

    def verify_spy(candidates, *tables):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, *tables)

    monkeypatch.setattr(decontamination, "_verified", verify_spy)
    items = [
        (item_id, random_text(item_id, 8 + item_id % 57)) for item_id in range(20_000)
    ]
    unrelated_text = " ".join(f"w{i}" for i in range(200_000))
    docs = frame(spark, [(1, unrelated_text), (2, items[77][1])])
    assert collect_sorted_tuples(
        find_contamination(docs, frame(spark, items, ITEMS_SCHEMA)).select(
            "doc_id", "item_id"
        )
    ) == [(2, 77)]
    assert sum(candidate_counts) < 200


def test_empty_benchmark_returns_no_matches(spark):
    assert find_contamination(
        frame(spark, [(1, random_text(1, 50))]), frame(spark, [], ITEMS_SCHEMA)
    ).isEmpty()
