"""Pipeline from raw documents to token shards: filter, deduplicate, decontaminate, mix and tokenize.

Each stage consumes the full output of the previous one, and all but the last preserve the input
schema, including extra columns. Null texts are treated as empty, and empty input yields empty output.
See each operator's docstring for how null and duplicate ids are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwright.llm.decontamination import decontaminate
from reelwright.llm.jaccard import drop_near_duplicates
from reelwright.llm.quality import drop_low_quality
from reelwright.llm.queries import (
    export_tokens,
    plan_production_mix,
    read_training_labels,
)
from reelwright.llm.tables import read_documents, read_table
from reelwright.runtime import scratch_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Drops nothing unless `docs` covers both labels."""
    return drop_low_quality(docs, read_training_labels(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id per cluster and one row per id."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or lightly edited."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Rows with a null id are dropped."""
    return plan_production_mix(docs).apply(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the token ids of every row, including duplicates, and return an index of the written rows."""
    return export_tokens(docs, out_dir)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_shards", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, materializing intermediate results as Parquet.

    Shards are written to `out_dir`, or by default to a new directory under `spark.checkpoint.dir`.
    """
    *transform_stages, (_, export) = STAGES
    docs = read_documents(spark, sf_dir)
    for _, transform in transform_stages:
        docs = scratch_table(transform(spark, docs, sf_dir))
    return export(spark, docs, sf_dir, out_dir)
