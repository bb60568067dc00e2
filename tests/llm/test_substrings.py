import random

import pytest

from reelwright.llm import queries, queries_sql
from reelwright.llm.substrings import remove_duplicate_substrings
from tests.helpers import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    apply_random_edits,
    frame,
    random_words,
    random_text,
    run_corpus_sql,
    split_words,
)


def reference_trim(rows, width):
    seen = set()
    for doc_id, text in sorted(rows):
        words = split_words(text)
        windows = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        removed_positions = {
            position
            for i, window in enumerate(windows)
            if window in seen
            for position in range(i, i + width)
        }
        seen.update(windows)
        yield doc_id, len(words), len(removed_positions), " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )


def test_substring_dedup_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, queries_sql.SUBSTRING_DEDUP_SQL)
    assert any(0 < row["n_removed"] < row["n_words"] for row in expected)
    assert_same_rows(
        collect_dicts(queries.substring_dedup(spark, sample_dir)), expected
    )


@pytest.mark.parametrize(
    ("either_plan", "width"),
    [("broadcast", 50), ("shuffled", 9)],
    indirect=["either_plan"],
)
def test_chained_duplicates_and_periodic_texts_match_brute_force(
    spark, either_plan, width
):
    rng = random.Random(width)
    texts = [random_words(seed, 300) for seed in range(3)]
    for _ in range(80):
        parent = rng.choice(texts)
        texts.append(
            apply_random_edits(
                parent[rng.randrange(20) :] + rng.choice(texts)[:60],
                rng.randrange(3),
                rng,
            )
        )
    texts += [
        apply_random_edits(["a", "b", "c"][: 1 + size % 3] * size, size % 4, rng)
        for size in range(30, 70)
    ]
    texts += [rng.choices("ab", k=40) for _ in range(30)]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))
    assert collect_sorted_tuples(
        remove_duplicate_substrings(frame(spark, rows), width).drop("repeats")
    ) == list(reference_trim(rows, width))


def test_handles_length_threshold_nulls_duplicate_rows_and_long_text(spark):
    passage = random_words(1, 120)
    long_text = random_text(2, 150_000)
    rows = [
        (1, " ".join(passage * 2)),
        (2, "x " + "\n\t".join(passage[:49])),
        (3, "y  " + "\n".join(passage[9:59]) + " z"),
    ]
    rows += [
        (4, None),
        (5, ""),
        (6, long_text),
        (6, long_text),
        (6, "A"),
        (7, f"before {long_text} after"),
        (None, long_text),
    ]
    rows_by_id = {
        row.doc_id: row
        for row in remove_duplicate_substrings(frame(spark, rows)).collect()
    }
    assert {
        doc_id: [tuple(span) for span in row.repeats]
        for doc_id, row in rows_by_id.items()
    } == {
        **dict.fromkeys([1, 2, 4, 5, 6], []),
        3: [(1, 51)],
        7: [(1, 150_001)],
    }
    assert [rows_by_id[doc_id].text for doc_id in (3, 4, 5, 6, 7)] == [
        "y z",
        "",
        "",
        long_text,
        "before after",
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(frame(spark, [])).isEmpty()
