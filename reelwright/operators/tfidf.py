"""TF-IDF with smoothed IDF, ln((1 + N) / (1 + df)) + 1, and L2-normalised vectors.

MLlib's estimators break vocabulary ties arbitrarily and omit the + 1, so the
vocabulary is fitted here and MLlib's transformers are only used to apply it.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.numbers import RANK_SCALE
from reelwright.functions.text import search_terms
from reelwright.operators.words import remove_stop_words

VOCABULARY_SIZE = 5000

# Sentinel that never occurs as a real term. It is added to every document, so its document frequency is N.
_ALL_DOCUMENTS_TERM = ""


class Vocabulary:
    """Selected terms with their term_id, occurrences, df and idf. The size is capped, so it can be sent to tasks."""

    def __init__(self, spark: SparkSession, terms: pa.Table) -> None:
        self.spark = spark
        term_stats = terms.select(["term", "occurrences", "df", "idf"])
        self.terms = term_stats.add_column(
            1, "term_id", [np.arange(len(terms), dtype=np.int32)]
        )

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        text_col: str,
        stop_words: DataFrame,
        size: int = VOCABULARY_SIZE,
    ) -> Vocabulary:
        """Select the `size` most frequent terms in one pass and one shuffle. Ties and ids follow code-point order."""
        # Emit each document's terms and then its distinct terms, so document frequency needs no document id in the shuffle.
        exploded = documents.select(
            search_terms(F.col(text_col)).alias("terms")
        ).select(
            F.size("terms").alias("size"),
            F.posexplode(
                F.concat(
                    "terms", F.array_distinct("terms"), F.lit([_ALL_DOCUMENTS_TERM])
                )
            ).alias("pos", "term"),
        )
        is_occurrence = F.col("pos") < F.col("size")
        counts = exploded.groupBy("term").agg(
            F.count_if(is_occurrence).alias("occurrences"),
            F.count_if(~is_occurrence).alias("df"),
        )
        candidates = remove_stop_words(counts, F.col("term"), stop_words)
        top_terms = candidates.orderBy(
            F.col("term") != _ALL_DOCUMENTS_TERM, F.desc("occurrences"), "term"
        ).limit(size + 1)
        terms = top_terms.toArrow().sort_by("term")
        doc_freq = terms["df"].to_numpy()
        return cls(
            documents.sparkSession,
            terms.append_column(
                "idf", [np.log((1 + doc_freq[:1]) / (1 + doc_freq)) + 1]
            ).slice(1),
        )

    @classmethod
    def load(cls, terms_df: DataFrame) -> Vocabulary:
        """Load a vocabulary from the saved output of `frame`."""
        return cls(terms_df.sparkSession, terms_df.toArrow().sort_by("term_id"))

    def frame(self) -> DataFrame:
        """Return the vocabulary as a DataFrame of (term, term_id, occurrences, df, idf)."""
        return self.spark.createDataFrame(self.terms).coalesce(1)

    def rarest_first(self) -> Vocabulary:
        """Return a copy with term ids reassigned in ascending order of document frequency."""
        return Vocabulary(
            self.spark, self.terms.sort_by([("df", "ascending"), ("term", "ascending")])
        )

    def vectorise(self, documents: DataFrame, text_col: str) -> DataFrame:
        """Replace `text_col` with sorted `term_ids` and their `weights`. Runs in the JVM without a shuffle."""
        weighted = self._stages.transform(
            documents.withColumn("_terms", search_terms(F.col(text_col)))
        )
        sparse_vector = F.unwrap_udt("_unit")
        return weighted.select(
            *(name for name in documents.columns if name != text_col),
            sparse_vector["indices"].cast("array<int>").alias("term_ids"),
            sparse_vector["values"].cast("array<double>").alias("weights"),
        )

    def spell_out(self, entries: DataFrame) -> DataFrame:
        """Add the `term` column with a broadcast join on `term_id`."""
        return entries.join(
            F.broadcast(self.frame().select("term_id", "term")), "term_id"
        )

    def postings(self, vectors: DataFrame, *key_cols: str) -> DataFrame:
        """Explode `vectors` into one (*key_cols, term, weight) row per entry."""
        entries = vectors.select(
            *key_cols,
            F.inline(F.arrays_zip("term_ids", "weights")).alias("term_id", "weight"),
        )
        return self.spell_out(entries).select(*key_cols, "term", "weight")

    @cached_property
    def _stages(self) -> PipelineModel:
        # MLlib requires at least one term. Avoid `from_vocabulary`, which makes one Py4J call per term.
        terms = self.terms["term"].to_pylist() or [_ALL_DOCUMENTS_TERM]
        idf = self.terms["idf"].to_pylist() or [0.0]
        jvm = self.spark._jvm
        java_terms = jvm.java.util.regex.Pattern.compile(" ").split(" ".join(terms))
        count_vectoriser = CountVectorizerModel(
            jvm.org.apache.spark.ml.feature.CountVectorizerModel(java_terms)
        )
        return PipelineModel(
            [
                count_vectoriser.setInputCol("_terms").setOutputCol("_counts"),
                ElementwiseProduct(
                    scalingVec=idf, inputCol="_counts", outputCol="_weighted"
                ),
                Normalizer(inputCol="_weighted", outputCol="_unit"),
            ]
        )


def top_weighted_entries(k: int) -> Column:
    """Return a vector's top `k` (term_id, weight) entries by weight rounded to six decimals, breaking ties by id."""

    def to_sortable_entry(term_id: Column, weight: Column) -> Column:
        return F.struct(
            -F.floor(weight * RANK_SCALE + 0.5),
            term_id.alias("term_id"),
            weight.alias("weight"),
        )

    return F.slice(
        F.sort_array(F.zip_with("term_ids", "weights", to_sortable_entry)), 1, k
    )
