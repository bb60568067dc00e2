from reelwright.llm import queries, queries_sql
from reelwright.llm.exact_dedup import find_exact_duplicates
from tests.helpers import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.llm.corpora import frame, random_text, run_corpus_sql, uses_python_workers


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    result = queries.exact_dedup(spark, sample_dir)
    assert_same_rows(
        collect_dicts(result), run_corpus_sql(sample_dir, queries_sql.EXACT_DEDUP_SQL)
    )
    assert not uses_python_workers(result)


def test_each_comparison_stage_separates_distinct_texts_and_ties_break_by_lowest_id(
    spark, either_plan
):
    long_text = random_text(1, 200_000)
    rows = [(1, "a b"), (2, "ab"), (3, "a\tb"), (4, "ba"), (5, "a b"), (6, "Ab")]
    rows += [(7, long_text + " x"), (8, long_text + " y"), (9, long_text + "\x0b\r\nx")]
    assert collect_sorted_tuples(find_exact_duplicates(frame(spark, rows))) == [
        (1, 1, 3, True),
        (2, 1, 3, False),
        (3, 1, 3, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (6, 6, 1, True),
        (7, 9, 2, False),
        (8, 8, 1, True),
        (9, 9, 2, True),
    ]


def test_handles_nulls_blanks_and_duplicate_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "twice"),
        (4, "twice"),
        (None, "twice"),
        (None, "alone"),
    ]
    assert collect_sorted_tuples(find_exact_duplicates(frame(spark, rows))) == [
        (1, 3, 3, False),
        (2, 3, 3, False),
        (3, 3, 3, True),
        (4, 4, 3, True),
        (4, 4, 3, True),
        (None, 4, 3, False),
        (None, None, 1, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(frame(spark, [])).isEmpty()
