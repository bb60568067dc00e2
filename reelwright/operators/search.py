"""Lexical (TF-IDF) and hybrid (TF-IDF plus plot embeddings) film recommenders.

A search is a list of (field, text) conditions, and a film's score is its mean cosine similarity to
the valid ones. A field only determines how its text is encoded, not which film field it must match.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.numbers import desc_by_score
from reelwright.functions.text import field_name, join_with_spaces
from reelwright.operators.encoders import Encoder, load_encoder
from reelwright.operators.matching import DEFAULT_LEXICAL_WEIGHT, find_top_k_matches
from reelwright.operators.ranking import allocate_id_ranges, top_k
from reelwright.operators.tfidf import VOCABULARY_SIZE, Vocabulary
from reelwright.runtime import create_literal_df
from reelwright.schemas import TABLE_SCHEMAS
from reelwright.sources.store import StoredSet

TOP_N = 5

# The top match is assumed to be the film the search describes, so it is not recommended.
DEFAULT_SKIP = 1

LEXICAL_FIELDS = ("title", "genres", "stars", "director", "plot_summary")
HYBRID_FIELDS = ("title", "genres", "stars", "plot_summary")
PLOT_FIELD = "plot_summary"

logger = logging.getLogger(__name__)


def full_text() -> Column:
    """Concatenate all five text fields of a film. Expects `genres` and `stars` to be arrays."""
    genres = F.array_join("genres", " ")
    stars = F.array_join("stars", " ")
    return join_with_spaces(
        F.col("title"), genres, stars, F.col("director"), F.col("plot_summary")
    )


def credits_text() -> Column:
    """Concatenate a film's title, genres and stars. Expects `genres` and `stars` to be strings."""
    return join_with_spaces(F.col("title"), F.col("genres"), F.col("stars"))


def create_single_search(
    spark: SparkSession,
    conditions: Mapping[str, str],
    fields: Sequence[str] = LEXICAL_FIELDS,
) -> DataFrame:
    """Build a one-row searches DataFrame, logging a warning for each condition whose field is not in `fields`."""
    for label in conditions:
        if label.strip().replace(" ", "_").lower() not in fields:
            logger.warning(
                "Ignoring the condition %r; the fields are %s", label, ", ".join(fields)
            )
    condition_records = [
        {"field": field, "text": text} for field, text in conditions.items()
    ]
    return create_literal_df(
        spark, [(0, None, condition_records)], TABLE_SCHEMAS["searches"]
    )


def explode_conditions(searches: DataFrame) -> DataFrame:
    """Return one (search_id, pos, label, field, text) row per condition.

    `pos` is 1-based, and `field` is `label` normalised to a column name.
    """
    exploded = searches.select("search_id", F.posexplode("conditions"))
    return exploded.select(
        "search_id",
        (F.col("pos") + 1).alias("pos"),
        F.col("col.field").alias("label"),
        field_name(F.col("col.field")).alias("field"),
        "col.text",
    )


def _mean_keyword_vectors(condition_vectors: DataFrame) -> DataFrame:
    """Average the TF-IDF vectors of each search's conditions, and return their count as `conditions`."""
    entries = condition_vectors.select(
        "search_id", F.posexplode_outer(F.arrays_zip("term_ids", "weights"))
    )
    term_sums = entries.groupBy(
        "search_id", F.col("col.term_ids").alias("term_id")
    ).agg(
        F.sum("col.weights").alias("weight"),
        F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("conditions"),
    )
    per_search = term_sums.groupBy("search_id").agg(
        F.sum("conditions").alias("conditions"),
        F.collect_list(
            F.when(F.col("term_id").isNotNull(), F.struct("term_id", "weight"))
        ).alias("entries"),
    )
    weights = F.transform("entries.weight", lambda weight: weight / F.col("conditions"))
    return per_search.withColumns(
        {"term_ids": F.col("entries.term_id"), "weights": weights}
    ).drop("entries")


@dataclass(frozen=True)
class LexicalIndex:
    """TF-IDF index over each film's full text. Batch searches require a bigint `id` and a `title` in `films`."""

    vocabulary: Vocabulary
    films: DataFrame

    @classmethod
    def fit(
        cls, films: DataFrame, stop_words: DataFrame, size: int = VOCABULARY_SIZE
    ) -> LexicalIndex:
        """Build the index from the `text` column, keeping all other columns alongside each vector."""
        vocabulary = Vocabulary.fit(films, "text", stop_words, size)
        return cls(vocabulary, vocabulary.vectorise(films, "text"))

    @classmethod
    def load(cls, stored: StoredSet) -> LexicalIndex:
        """Load the current version of the index from `stored`. No other tables are required."""
        version = stored.current()
        return cls(Vocabulary.load(version.read("vocabulary")), version.read("films"))

    def save(self, target: StoredSet) -> None:
        """Save the index to `target`, fully replacing the previous version."""
        with target.replacing() as version:
            version.write({"vocabulary": self.vocabulary.frame(), "films": self.films})
            version.properties.update(
                vocabulary_size=len(self.vocabulary.terms), fields=LEXICAL_FIELDS
            )

    @classmethod
    def extend(
        cls, stored: StoredSet, films: DataFrame, reserved_ids: DataFrame
    ) -> LexicalIndex:
        """Append films whose title is not yet indexed, vectorising them with the existing vocabulary.

        `films` must be unique by title. New ids start above the maximum id in both the index and
        the single-column DataFrame `reserved_ids`.
        """
        index = cls.load(stored)
        new_films = films.join(index.films, "title", "left_anti")
        max_id = (
            index.films.select("id").union(reserved_ids).agg(F.max("id")).first()[0]
            or 0
        )
        table = stored.current().table("films")
        table.append(
            index.vocabulary.vectorise(
                allocate_id_ranges(new_films, ["title"], {"id": F.lit(1)}, max_id),
                "text",
            )
        )
        return cls(index.vocabulary, table.read())

    def weigh_conditions(self, searches: DataFrame) -> DataFrame:
        """Compute a TF-IDF vector for each condition with a supported field and non-empty text."""
        valid_conditions = explode_conditions(searches).filter(
            F.col("field").isin(*LEXICAL_FIELDS) & (F.col("text") != "")
        )
        return self.vocabulary.vectorise(valid_conditions, "text")

    def scores(self, conditions: Mapping[str, str]) -> DataFrame:
        """Compute each film's `score` for one search with a JVM-only scan. Return no rows if no condition is valid."""
        condition_vectors = self.weigh_conditions(
            create_single_search(self.films.sparkSession, conditions)
        ).collect()
        mean_vector = [0.0] * len(self.vocabulary.terms)
        for condition in condition_vectors:
            for term_id, weight in zip(
                condition.term_ids, condition.weights, strict=True
            ):
                mean_vector[term_id] += weight / len(condition_vectors)
        query_vector = F.from_json(F.lit(json.dumps(mean_vector)), "array<double>")
        score = F.aggregate(
            F.arrays_zip("term_ids", "weights"),
            F.lit(0.0),
            lambda acc, entry: acc
            + entry.weights * F.get(query_vector, entry.term_ids),
        )
        return (
            (self.films if condition_vectors else self.films.limit(0))
            .withColumn("score", score)
            .drop("term_ids", "weights")
        )

    def recommend(
        self,
        conditions: Mapping[str, str],
        top_n: int = TOP_N,
        skip: int = DEFAULT_SKIP,
        key: Sequence[str] = ("id",),
    ) -> DataFrame:
        """Return the recommended films for one search, with `score` and `rank`. Ties are broken by `key`."""
        return top_k(
            self.scores(conditions),
            top_n,
            [desc_by_score(F.col("score")), *key],
            skip=skip,
        )

    def recommend_all(
        self, searches: DataFrame, top_n: int = TOP_N, skip: int = DEFAULT_SKIP
    ) -> DataFrame:
        """Return (search_id, rank, id, title, score) for every search with a valid condition, in a single pass."""
        queries = _mean_keyword_vectors(self.weigh_conditions(searches))
        matches = find_top_k_matches(
            queries, ["search_id"], self.films, top_n, skip, ["title"]
        )
        return matches.select("search_id", "rank", "id", "title", "score")


@dataclass(frozen=True)
class HybridIndex:
    """Index that combines TF-IDF vectors with plot embeddings.

    Both components are stored unscaled, so `lexical_weight` can be tuned without a rebuild.
    Embeddings are not normalised, so a large norm reduces the contribution of a film's keyword matches.
    """

    vocabulary: Vocabulary
    encoder: Encoder
    films: DataFrame
    lexical_weight: float = DEFAULT_LEXICAL_WEIGHT

    @classmethod
    def fit(
        cls,
        films: DataFrame,
        stop_words: DataFrame,
        encoder: Encoder,
        size: int = VOCABULARY_SIZE,
    ) -> HybridIndex:
        """Index films of (id, title, text, plot_summary). A null `text` fails the job."""
        text = F.coalesce(
            "text", F.raise_error(F.format_string("Film %d has no text", "id"))
        )
        validated = films.withColumn("text", text)
        vocabulary = Vocabulary.fit(validated, "text", stop_words, size)
        return cls(
            vocabulary,
            encoder,
            encoder.encode(vocabulary.vectorise(validated, "text"), PLOT_FIELD),
        )

    @classmethod
    def load(cls, stored: StoredSet, encoder: Encoder | None = None) -> HybridIndex:
        """Load the current version of the index from `stored`. `encoder` is only required for a custom encoder."""
        version = stored.current()
        vocabulary = Vocabulary.load(version.read("vocabulary"))
        films = version.read("films")
        return cls(
            vocabulary,
            load_encoder(version, encoder),
            films,
            version.properties["lexical_weight"],
        )

    def save(self, target: StoredSet) -> None:
        """Save the index to `target`, fully replacing the previous version."""
        encoder_settings, encoder_tables = self.encoder.stored_form()
        with target.replacing() as version:
            version.write(
                {
                    "vocabulary": self.vocabulary.frame(),
                    "films": self.films,
                    **encoder_tables,
                }
            )
            version.properties.update(
                encoder=encoder_settings, lexical_weight=self.lexical_weight
            )

    def measures(self) -> DataFrame:
        """Return the term count, total term weight, embedding norm and fused vector norm for each film `id`."""
        squared_norm = F.aggregate(
            "weights", F.lit(0.0), lambda acc, weight: acc + weight * weight
        )
        fused_norm = F.hypot(
            F.sqrt(squared_norm) * self.lexical_weight,
            F.col("embedding_norm") * (1 - self.lexical_weight),
        )
        return self.films.select(
            "id",
            F.size("weights").alias("n_terms"),
            F.aggregate("weights", F.lit(0.0), lambda acc, weight: acc + weight).alias(
                "weight_sum"
            ),
            "embedding_norm",
            fused_norm.alias("fused_norm"),
        )

    @staticmethod
    def skipped_conditions(searches: DataFrame) -> DataFrame:
        """Return the conditions that are ignored because this index does not support their field."""
        is_supported = F.coalesce(F.col("field").isin(*HYBRID_FIELDS), F.lit(False))
        return explode_conditions(searches).filter(~is_supported).drop("field")

    def recommend(
        self,
        conditions: Mapping[str, str],
        top_n: int = TOP_N,
        skip: int = DEFAULT_SKIP,
    ) -> DataFrame:
        """Return (rank, id, title, score) recommendations for one search."""
        results = self.recommend_all(
            create_single_search(self.films.sparkSession, conditions, HYBRID_FIELDS),
            top_n,
            skip,
        )
        return results.drop("search_id", "lexical_weight")

    def recommend_all(
        self,
        searches: DataFrame,
        top_n: int = TOP_N,
        skip: int = DEFAULT_SKIP,
        lexical_weights: Sequence[float] = (),
    ) -> DataFrame:
        """Return (search_id, lexical_weight, rank, id, title, score), evaluating all weights in a single pass."""
        weights = lexical_weights or [self.lexical_weight]
        matches = find_top_k_matches(
            self._queries(searches),
            ["search_id"],
            self.films,
            top_n,
            skip,
            ["title"],
            weights,
        )
        return matches.select(
            "search_id", "lexical_weight", "rank", "id", "title", "score"
        )

    def _queries(self, searches: DataFrame) -> DataFrame:
        """Average each search's unit condition vectors, so that one dot product gives the mean cosine similarity."""
        valid_conditions = explode_conditions(searches).filter(
            F.col("field").isin(*HYBRID_FIELDS) & F.col("text").isNotNull()
        )
        is_plot = F.col("field") == PLOT_FIELD
        keywords = valid_conditions.select(
            "search_id", F.when(~is_plot, F.col("text")).alias("text")
        )
        plot_embeddings = (
            self.encoder.encode(
                valid_conditions.filter(is_plot).select("search_id", "text"), "text"
            )
            .filter("embedding_norm > 0")
            .groupBy("search_id")
            .agg(F.collect_list(F.struct("embedding", "embedding_norm")).alias("plots"))
        )

        def add_to_mean(acc: Column, plot: Column) -> Column:
            return F.zip_with(
                acc,
                plot.embedding,
                lambda a, b: a + b / plot.embedding_norm / F.col("conditions"),
            )

        embedding = F.aggregate(
            F.coalesce("plots", F.array()),
            F.array_repeat(F.lit(0.0), self.encoder.dimension),
            add_to_mean,
        )
        keyword_vectors = _mean_keyword_vectors(
            self.vocabulary.vectorise(keywords, "text")
        )
        return keyword_vectors.join(plot_embeddings, "search_id", "left").withColumn(
            "embedding", embedding
        )
