import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelwright.llm import queries
from reelwright.llm.license_rules import RULES, Rule
from reelwright.llm.licenses import find_licenses
from tests.helpers import read_records, collect_dicts
from tests.llm.corpora import frame, uses_python_workers

PHRASES = {
    ("cc", "by"): "cc-by",
    ("general", "public", "license"): "gpl",
    ("all", "rights", "reserved"): "reserved",
}


def run_detection(spark, texts, rules=RULES):
    rows = (
        find_licenses(frame(spark, list(enumerate(texts))), rules)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [
            (detection.label, detection.start, detection.end)
            for detection in row.detections
        ]
        for row in rows
    ]


def test_license_scan_matches_reference_phrase_search(spark, sample_dir):
    result = queries.license_scan(spark, sample_dir)
    rows_by_id = {row["doc_id"]: row for row in collect_dicts(result)}
    docs = read_records(sample_dir, "documents")
    assert len(rows_by_id) == len(docs) and not uses_python_workers(result)
    for doc in docs:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (doc["text"] or "").encode().lower().decode(),
        )
        matches = [
            (i, PHRASES[phrase])
            for i in range(len(words))
            for phrase in PHRASES
            if tuple(words[i : i + len(phrase)]) == phrase
        ]
        row, starts, labels = (
            rows_by_id[doc["doc_id"]],
            [i for i, _ in matches],
            {label for _, label in matches},
        )
        assert (row["n_words"], row["n_base"], row["base_labels"]) == (
            len(words),
            len(matches),
            ",".join(sorted(labels)),
        )
        assert (row["first_word"], row["last_word"]) == (
            min(starts, default=None),
            max(starts, default=None),
        )
        assert labels <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1
    assert {"mit", "apache-2.0", "cc-by,cc-by-nc"} <= {
        row["labels"] for row in rows_by_id.values()
    }


def test_detects_most_specific_license(spark):
    expected = {
        "Under CC BY-NC-SA 4.0; the logo is CC_BY.": [
            ("cc-by-nc-sa", 1, 7),
            ("cc-by", 10, 12),
        ],
        "GNU Lesser General Public License, version 2.1": [("lgpl-2.1", 0, 8)],
        "// SPDX-License-Identifier: GPL-2.0-or-later": [("gpl-2.0-or-later", 0, 8)],
        "https://www.apache.org/licenses/LICENSE-2.0": [("apache-2.0", 2, 8)],
        "This is not licensed under the MIT License.": [("disclaimed", 2, 8)],
        "Tous droits réservés.": [("reserved", 0, 3)],
        "Er kam mit dem Zug. A driving license. Acc by. Small rights reserved": [],
    }
    assert run_detection(spark, expected) == list(expected.values())


def test_overlapping_matches_resolve_by_containment_then_priority(spark):
    rule_specs = [
        ("inner", "b", "b"),
        ("left", "a", "a b c"),
        ("right", "d", "c d"),
        ("twin", "d", "c d"),
        ("shut", "z", "e"),
    ]
    rules = [
        Rule(label, (keyword,), pattern, 1.0) for label, keyword, pattern in rule_specs
    ]
    assert run_detection(spark, ["a b c d", "b c d", "e", "e z"], rules) == [
        [("left", 0, 3)],
        [("inner", 0, 1), ("right", 1, 3)],
        [],
        [("shut", 0, 1)],
    ]


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.data())
@pytest.mark.parametrize("first", range(0, len(RULES), 40))
def test_keyword_prefilter_has_no_false_negatives(first, data):
    for rule in RULES[first : first + 40]:
        assert set(rule.keywords) & set(
            data.draw(st.from_regex(rule.pattern, fullmatch=True)).split()
        ), rule


@pytest.mark.parametrize("ids", [[], [None, 1, 1, 2]])
def test_returns_one_result_per_row_regardless_of_id_or_text_length(spark, ids):
    rows = list(zip(ids, [None, "", "", "All rights reserved. CC BY-SA! " * 10_000]))
    result = find_licenses(frame(spark, rows)).selectExpr(
        "doc_id", "n_words", "size(matches)", "size(detections)"
    )
    expected = [
        (doc_id, 60_000, 30_000, 20_000) if text else (doc_id, 0, 0, 0)
        for doc_id, text in rows
    ]
    assert [tuple(row) for row in result.collect()] == expected
