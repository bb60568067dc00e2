"""Licence statements in texts, found by ordered signature rules with built-in functions only."""

from __future__ import annotations

import json
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.llm.license_rules import RULES, Rule
from reelwright.llm.words import split_words

# ASCII letters and digits, and everything beyond ASCII.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_RULES_SCHEMA = "array<struct<rule: int, label: string, confidence: double, keywords: array<string>, regex: string>>"


def _prefilter_rules(words: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The keywords among `words`, and the rules that they let through once they are in the column `keywords`."""
    table = [
        {
            **rule._asdict(),
            "rule": place,
            "regex": f"(?<![^ ])(?:{rule.pattern})(?![^ ])",
        }
        for place, rule in enumerate(rules)
    ]
    keywords = F.split(
        F.lit(" ".join(sorted({word for rule in rules for word in rule.keywords}))), " "
    )
    constant = F.from_json(F.lit(json.dumps(table)), _RULES_SCHEMA)
    gated = F.filter(
        constant, lambda rule: F.arrays_overlap(rule["keywords"], F.col("keywords"))
    )
    return F.array_intersect(words, keywords), F.when(
        F.size("keywords") > 0, gated
    ).otherwise(F.array())


def _find_rule_matches(line: Column, rules: Column) -> Column:
    """Every place where one of `rules` matches `line`, as intervals of words in the order of their starts."""

    def marked(rule: Column) -> Column:
        # No word holds an angle bracket, so these show where each match begins and ends.
        words = F.split(F.regexp_replace(line, rule["regex"], F.lit("<$0>")), " ")
        return F.struct(rule.alias("of"), words.alias("words"))

    def intervals(found: Column) -> Column:
        firsts = F.array_compact(
            F.transform(
                found["words"], lambda word, at: F.when(word.startswith("<"), at)
            )
        )
        stops = F.array_compact(
            F.transform(
                found["words"], lambda word, at: F.when(word.endswith(">"), at + 1)
            )
        )
        facts = [
            found["of"][name].alias(name) for name in ("rule", "label", "confidence")
        ]
        return F.zip_with(
            firsts,
            stops,
            lambda first, stop: F.struct(
                first.alias("start"), stop.alias("end"), *facts
            ),
        )

    matching = F.filter(rules, lambda rule: F.regexp_like(line, rule["regex"]))
    return F.sort_array(
        F.flatten(F.transform(F.transform(matching, marked), intervals))
    )


def _contains(rival: Column, match: Column) -> Column:
    covers = (rival["start"] <= match["start"]) & (rival["end"] >= match["end"])
    return covers & (rival["end"] - rival["start"] > match["end"] - match["start"])


def _overlaps_with_higher_priority(rival: Column, match: Column) -> Column:
    return (
        (rival["start"] < match["end"])
        & (match["start"] < rival["end"])
        & (rival["rule"] < match["rule"])
    )


def _suppress_matches(
    matches: Column, reach: Column, beats: Callable[[Column, Column], Column]
) -> Column:
    """The matches that none of the `reach` neighbours on either side beats."""

    def survives(match: Column, at: Column) -> Column:
        rivals = F.slice(matches, F.greatest(at + 1 - reach, F.lit(1)), 2 * reach + 1)
        return ~F.exists(rivals, lambda rival: beats(rival, match))

    return F.filter(matches, survives)


def find_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per document: `n_words`, all `matches` of the rules, and the `detections` that remain of them.

    Rules see the text's words, with A-Z in lower case and one space between them, and run only on
    texts that hold one of their keywords. A match has `start` and `end` (words from 0, end
    exclusive), `rule` (its place in `rules`), `label` and `confidence`. A match inside a longer one is
    suppressed; of the rest, one that overlaps a match of an earlier rule is too. Nothing is shuffled.

    There is one result per input row, with its id as it is, even if null or repeated. Null and empty
    texts have no words and no matches, and an empty table gives no rows.
    """
    text = F.col("text")
    keywords, gated = _prefilter_rules(F.col("words"), rules)
    line = F.translate(
        F.array_join(split_words(text, _WORD_PATTERN), " "),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    # Each rule starts at most one match per word, so matches further apart in the list can't overlap.
    longest = F.array_max(
        F.transform("matches", lambda match: match["end"] - match["start"])
    )
    reach = longest * F.size(F.array_distinct("matches.rule"))
    return (
        docs.select(
            "doc_id", text, split_words(F.lower(text), _WORD_PATTERN).alias("words")
        )
        .select(
            "doc_id",
            text,
            F.size("words").cast("long").alias("n_words"),
            keywords.alias("keywords"),
        )
        .withColumns({"rules": gated, "line": F.when(F.size("keywords") > 0, line)})
        .withColumn("matches", _find_rule_matches(F.col("line"), F.col("rules")))
        .withColumn("reach", reach)
        .withColumn(
            "outermost", _suppress_matches(F.col("matches"), F.col("reach"), _contains)
        )
        .withColumn(
            "detections",
            _suppress_matches(
                F.col("outermost"), F.col("reach"), _overlaps_with_higher_priority
            ),
        )
        .select("doc_id", "n_words", "matches", "detections")
    )
