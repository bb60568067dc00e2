import re
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelwright.functions import lists, numbers, text
from reelwright.runtime import create_literal_df


def apply(spark, column_fn, values, data_type="string"):
    df = create_literal_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def assert_cases(spark, column_fn, cases, data_type="string"):
    assert dict(zip(cases, apply(spark, column_fn, cases, data_type))) == cases


@pytest.mark.parametrize(
    ("duration", "strict", "lenient"),
    [
        ("1h 45min", 105, 105),
        ("2h", 120, 120),
        ("45min", 45, 45),
        ("1h 45m", 60, 105),
        ("45m", None, 45),
        ("1h45min", None, 105),
        ("1h  45m", 60, None),
        ("2hours", 120, None),
        ("12345min", None, None),
        ("PG-13", None, None),
        ("", None, None),
        (None, None, None),
    ],
)
def test_duration_minutes(spark, duration, strict, lenient):
    assert apply(spark, numbers.duration_minutes, [duration]) == [strict]
    assert apply(
        spark, lambda value: numbers.duration_minutes(value, lenient=True), [duration]
    ) == [lenient]


def test_parse_integer_accepts_only_ascii_digits_within_range(spark):
    cases = {
        " 2019 ": 2019,
        "007": 7,
        "2147483648": None,
        "-1": None,
        "1.0": None,
        "7\n": None,
        "": None,
    }
    assert_cases(spark, lambda value: numbers.parse_integer(value, "int"), cases)


def test_displayed_count(spark):
    cases = {
        "(1.2K)": 1200,
        " 1,234 ": 1234,
        "(87)": 87,
        "3M": 3_000_000,
        "1.5": None,
        "12,34": None,
        "K": None,
    }
    assert_cases(spark, numbers.displayed_count, cases)


def test_staged_rating_rounds_half_up(spark):
    cases = {
        7.25: Decimal("7.3"),
        6.85: Decimal("6.9"),
        -0.05: Decimal("-0.1"),
        99.95: None,
        float("nan"): None,
    }
    assert_cases(spark, numbers.staged_rating, cases, "double")


def test_split_list_keeps_empty_and_duplicate_entries(spark):
    cases = {
        " Drama , War,Drama": ["Drama", "War", "Drama"],
        "a,, ": ["a", "", ""],
        "\ta": ["\ta"],
        "": [""],
        None: [],
    }
    assert_cases(spark, lists.split_list, cases)
    assert_cases(
        spark,
        lambda value: lists.split_list(value, any_white_space=True),
        {"\ta ,\nb c ": ["a", "b c"]},
    )


def test_multi_hot_encode_matches_whole_entries(spark):
    categories = F.lit(["Music", "Musical", "War"])
    assert_cases(
        spark,
        lambda value: lists.multi_hot_encode(lists.split_list(value), categories),
        {"Musical, War, War": [0, 1, 1]},
    )


def test_field_name(spark):
    assert_cases(
        spark,
        text.field_name,
        {" Plot Summary\t": "plot_summary", "GENRES": "genres", None: None},
    )


def test_singular(spark):
    assert_cases(
        spark, text.singular, {"cats": "cat", "boss": "boss", "cat": "cat", "🎬s": "🎬"}
    )


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.text("aZsS19_' -,é́Жナ🎬", max_size=14), min_size=30, max_size=60))
def test_tokenisers_match_python_reference(spark, texts):
    def tokenise(value):
        stripped = (
            re.sub(r"'[sS]$", "", word) for word in re.findall(r"\w[\w']*", value)
        )
        return [word for word in stripped if not word.isdigit()]

    assert apply(spark, text.cloud_words, texts) == [tokenise(value) for value in texts]
    assert apply(spark, text.search_terms, texts) == [
        re.findall(r"\w\w+", value.lower()) for value in texts
    ]
