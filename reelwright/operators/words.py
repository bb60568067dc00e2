"""Word and phrase frequencies for word clouds. Stop words are passed as a DataFrame with a single `word` column."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwright.functions.text import (
    cloud_words,
    search_terms,
    singular,
    drop_last_char,
)
from reelwright.operators.joins import hot_key_threshold, lookup_join
from reelwright.operators.ranking import top_k
from reelwright.operators.sketches import approx_frequent_values
from reelwright.runtime import (
    broadcast_if_small,
    collect_if_small,
    materialise,
    scratch_table,
)

CLOUD_SIZE = 200
PHRASE_THRESHOLD = 30.0

_MIN_PROBABILITY = 1e-10
_MAX_INLINE_STOP_WORDS = 10_000


def remove_stop_words(
    rows: DataFrame, word: Column, stop_words: DataFrame
) -> DataFrame:
    """Drop rows where `word` is a stop word. `word` must already be lower case."""
    # Spark would push an anti-join below an aggregate and check every occurrence instead of each distinct word.
    joined = rows.join(stop_words.toDF("_stop"), word == F.col("_stop"), "left")
    return joined.filter(F.col("_stop").isNull()).drop("_stop")


def with_terms(
    rows: DataFrame,
    key: str,
    text: str,
    stop_words: DataFrame,
    max_inline: int = _MAX_INLINE_STOP_WORDS,
) -> DataFrame:
    """Add a `terms` column with the search terms of `text` in their original order, excluding stop words.

    Up to `max_inline` stop words are applied as an array filter; longer lists use a join and regroup by `key`.
    """
    terms = search_terms(F.col(text))
    collected_stop_words = collect_if_small(stop_words, max_inline)
    if collected_stop_words is not None:
        stop_list = collected_stop_words.column(0).to_pylist()
        return rows.withColumn(
            "terms", F.filter(terms, lambda term: ~term.isin(stop_list))
        )
    filtered = remove_stop_words(
        rows.select(key, F.posexplode(terms)), F.col("col"), stop_words
    )
    terms_by_key = filtered.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("pos", "col")))["col"].alias("terms")
    )
    return rows.join(terms_by_key, key, "left").withColumn(
        "terms", F.coalesce("terms", F.array())
    )


def _top_terms(terms: DataFrame, size: int, by: Sequence[str]) -> DataFrame:
    top_terms = top_k(terms, size, [F.desc("frequency"), "term"], by).drop("rank")
    return top_terms.withColumn(
        "weight", F.col("frequency") / F.max("frequency").over(Window.partitionBy(*by))
    )


def word_frequencies(
    rows: DataFrame, text: str, stop_words: DataFrame, size: int = CLOUD_SIZE
) -> DataFrame:
    """Return (term, display, frequency, weight) for the most frequent single words.

    Case variants are merged, and a plural is merged into its singular if both occur. `display` is
    the most frequent spelling, and `weight` is the frequency divided by the maximum frequency.
    """
    spelling_counts = (
        rows.select(F.explode(cloud_words(F.col(text))).alias("spelling"))
        .groupBy("spelling")
        .count()
    )
    term = F.lower("spelling")
    # Window partitions stay small: each holds only the case variants of a singular and its plural.
    should_merge = (term != singular(term)) & F.max(term == singular(term)).over(
        Window.partitionBy(singular(term))
    )
    merged = (
        remove_stop_words(spelling_counts, term, stop_words)
        .withColumn(
            "spelling",
            F.when(should_merge, drop_last_char(F.col("spelling"))).otherwise(
                F.col("spelling")
            ),
        )
        .groupBy("spelling")
        .agg(F.sum("count").alias("count"))
    )
    terms = merged.groupBy(term.alias("term")).agg(
        F.min_by("spelling", F.struct(-F.col("count"), "spelling")).alias("display"),
        F.sum("count").alias("frequency"),
    )
    return _top_terms(terms, size, ())


def likelihood_ratio(
    bigram_count: Column, first_count: Column, second_count: Column, total: Column
) -> Column:
    """Compute Dunning's (1993) log-likelihood ratio, which tests whether a bigram occurs more often than by chance."""

    def log_likelihood(k: Column, n: Column, p: Column) -> Column:
        epsilon = F.lit(_MIN_PROBABILITY)
        return k * F.log(F.greatest(p, epsilon)) + (n - k) * F.log(
            F.greatest(1 - p, epsilon)
        )

    def log_ratio(k: Column, n: Column) -> Column:
        return log_likelihood(k, n, F.try_divide(k, n)) - log_likelihood(
            k, n, second_count / total
        )

    score = 2 * (
        log_ratio(bigram_count, first_count)
        + log_ratio(second_count - bigram_count, total - first_count)
    )
    return F.when((first_count == total) | (second_count == total), 0.0).otherwise(
        score
    )


class WordCounts:
    """Lower-case word and bigram counts per `by` group, computed in one pass over the texts.

    Bigrams never span rows. `copies` names a column with the number of texts each row represents. Counts
    are keyed by stem (the word without a plural s), so merging plurals needs no self-join. If texts belong
    to multiple groups, `rows` must have an `audience` column, which `audiences` maps to its groups.
    """

    def __init__(
        self,
        rows: DataFrame,
        text: str,
        stop_words: DataFrame,
        by: Sequence[str] = (),
        copies: str | None = None,
        audiences: DataFrame | None = None,
    ) -> None:
        self.by = list(by)
        input_keys = by if audiences is None else ["audience"]
        tokenised = rows.select(
            *input_keys,
            (F.col(copies) if copies else F.lit(1)).alias("copies"),
            cloud_words(F.lower(text)).alias("word"),
        )
        next_words = F.slice("word", 2, F.greatest(F.size("word"), F.lit(0))).alias(
            "next"
        )
        bigrams = tokenised.select(
            *input_keys, "copies", F.inline(F.arrays_zip("word", next_words))
        )
        filtered = remove_stop_words(bigrams, F.col("word"), stop_words)
        flagged = filtered.join(
            stop_words.toDF("_stop"), F.col("next") == F.col("_stop"), "left"
        )
        grouped = flagged.groupBy(
            *input_keys,
            "word",
            F.when(F.col("_stop").isNull(), F.col("next")).alias("next"),
        )
        if audiences is not None:
            audience_counts = materialise(grouped.agg(F.sum("copies").alias("copies")))
            grouped = lookup_join(
                audience_counts, audiences, "audience", "word"
            ).groupBy(*by, "word", "next")
        self._steps = materialise(grouped.agg(F.sum("copies").alias("count")))

        words = self._merged("word")
        totals = self._steps.groupBy(*by).agg(F.sum("count").alias("total"))
        words = (
            words.join(broadcast_if_small(totals), self.by)
            if by
            else words.withColumn("total", totals.scalar())
        )
        self._words = scratch_table(words)

    def _merged(self, word_col: str, *extra_keys: str) -> DataFrame:
        """Aggregate `word_col` by stem into (stem, term, frequency). `term` stays plural if the singular never occurs."""
        word = F.col(word_col)
        stems = self._steps.filter(word.isNotNull()).withColumn("stem", singular(word))
        term = F.when(F.bool_or(word == F.col("stem")), F.col("stem")).otherwise(
            F.concat("stem", F.lit("s"))
        )
        return stems.groupBy(*self.by, *extra_keys, "stem").agg(
            term.alias("term"), F.sum("count").alias("frequency")
        )

    def phrases(self, threshold: float = PHRASE_THRESHOLD) -> DataFrame:
        """Return (term, frequency, score, first, second) for bigrams whose log-likelihood ratio exceeds `threshold`."""
        bigrams = self._merged("next", "word").select(
            *self.by,
            F.concat_ws(" ", "word", "term").alias("term"),
            "frequency",
            singular(F.col("word")).alias("first"),
            F.col("stem").alias("second"),
        )

        @cache
        def get_hot_key_hashes() -> list[int]:
            top_words = self._words.orderBy(F.desc("frequency")).limit(
                int(1 / hot_key_threshold(bigrams))
            )
            return [
                key_hash
                for (key_hash,) in top_words.select(
                    F.xxhash64(*self.by, "stem")
                ).collect()
            ]

        for side in ("first", "second"):
            counts = self._words.drop("term").withColumnsRenamed(
                {"stem": side, "frequency": f"{side}_count"}
            )
            bigrams = lookup_join(
                bigrams.drop("total"),
                counts,
                [*self.by, side],
                "term",
                hot=get_hot_key_hashes,
            )
        score = likelihood_ratio(
            F.col("frequency"),
            F.col("first_count"),
            F.col("second_count"),
            F.col("total"),
        )
        scored = bigrams.select(
            *self.by, "term", "frequency", score.alias("score"), "first", "second"
        )
        return scored.filter(F.col("score") > threshold)

    def cloud(
        self, size: int = CLOUD_SIZE, threshold: float = PHRASE_THRESHOLD
    ) -> DataFrame:
        """Return (term, frequency, weight) for the most frequent words and phrases.

        Each phrase's count is subtracted from the counts of its two words.
        """

        def make_entry(key: Column, term: Column, frequency: Column) -> Column:
            return F.struct(
                key.alias("stem"), term.alias("term"), frequency.alias("frequency")
            )

        count = F.col("frequency")
        null_term = F.lit(None).cast("string")
        adjustments = F.array(
            make_entry(F.col("term"), F.col("term"), count),
            make_entry(F.col("first"), null_term, -count),
            make_entry(F.col("second"), null_term, -count),
        )
        entries = (
            self.phrases(threshold)
            .select(*self.by, F.inline(adjustments))
            .union(self._words.drop("total"))
        )
        terms = entries.groupBy(*self.by, "stem").agg(
            F.min("term").alias("term"), F.sum(count).alias("frequency")
        )
        return _top_terms(terms.filter(count > 0).drop("stem"), size, self.by)


def approx_frequent_terms(
    rows: DataFrame, text: str, stop_words: DataFrame, min_support: float, error: float
) -> DataFrame:
    """Return (term, estimate, total_terms) for terms whose share of all occurrences is at least `min_support` +/- `error`."""
    terms = remove_stop_words(
        rows.select(F.explode(search_terms(F.col(text)))), F.col("col"), stop_words
    )
    return approx_frequent_values(terms, F.col("col"), min_support, error).toDF(
        "term", "estimate", "total_terms"
    )
