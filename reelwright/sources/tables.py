"""Read input tables, each stored as a Parquet file or directory named `<table>.parquet`."""

from __future__ import annotations

import hashlib
import posixpath
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from reelwright.schemas import TABLE_SCHEMAS
from reelwright.sources import files

_BYTES_PER_SPLIT = 128 * 2**20


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table with its declared schema. Set `spread` to repartition small inputs for costly row work."""
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return repartition_if_small(df) if spread else df


def input_size_at_most(df: DataFrame, max_bytes: int) -> bool:
    """Return whether `df` is file-backed and its input files total at most `max_bytes`."""
    input_files = df.inputFiles()
    sizes = (
        file.size
        for uri in input_files
        for file in files.list_entries(df.sparkSession, unquote(uri))
    )
    return bool(input_files) and all(
        running_total <= max_bytes for running_total in accumulate(sizes)
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition `df` across all cores if its input files are too few and too small to give each core a split."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = len(df.inputFiles()) < cores and input_size_at_most(
        df, cores * _BYTES_PER_SPLIT
    )
    return df.repartition(cores) if needs_repartition else df


def fingerprint_input_files(df: DataFrame) -> str:
    """Return a short hash of the paths, sizes and modification times of the files that `df` reads."""
    input_files = {posixpath.split(unquote(uri)) for uri in df.inputFiles()}
    file_infos = [
        file
        for folder in sorted({folder for folder, _ in input_files})
        for file in files.list_entries(df.sparkSession, folder)
        if (folder, posixpath.basename(file.path)) in input_files
    ]
    return hashlib.sha256(repr(file_infos).encode()).hexdigest()[:16]
