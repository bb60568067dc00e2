"""Restartable end-to-end refresh pipeline: load, profile, clean and normalise."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelwright.operators.cleaning import clean
from reelwright.operators.merging import find_new_rows
from reelwright.operators.modelling import read_model, write_model
from reelwright.operators.quality import count_nulls, padded_rows
from reelwright.operators.records import conform_to_schema
from reelwright.plans.ingest import open_staging
from reelwright.runtime import resolve_output_dir, run_concurrently
from reelwright.schemas import FILM_FIELDS
from reelwright.sources.store import StoredSet, StoredTable
from reelwright.sources.tables import fingerprint_input_files, read_table

__all__ = ["refresh_catalogue"]

# Tables derived from the merged staging table. The two data quality reports run on the uncleaned data.
STAGES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "null_profile": lambda df: count_nulls(df, FILM_FIELDS),
    "whitespace_audit": padded_rows,
    "cleaned": clean,
}


def refresh_catalogue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage, clean and normalise newly scraped records, and return the recommender's input.

    Each stage is written under `out_dir` with a fingerprint of its input, so an interrupted run
    resumes at the first incomplete stage and new records cause every stage to rerun. `movies`
    is only used to seed the staging table on the first run.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    staging = open_staging(spark, data_dir, out_dir)
    records = read_table(spark, data_dir, "scraped_records")
    new_records = conform_to_schema(
        find_new_rows(records, staging.read(), "title", ["record_id"]), "record_id"
    )
    staging.append(new_records, label=fingerprint_input_files(records))
    staged_films = staging.read()
    fingerprint = fingerprint_input_files(staged_films)

    def run_stage(name: str) -> None:
        table = StoredTable(spark, f"{out_dir}/{name}")
        if not table.is_from(fingerprint):
            table.replace(STAGES[name](staged_films), fingerprint)

    run_concurrently(spark, run_stage, STAGES)
    model = StoredSet(spark, f"{out_dir}/model")
    if not model.is_from(fingerprint):
        write_model(
            StoredTable(spark, f"{out_dir}/cleaned").read(),
            ["movie_id", "title"],
            model,
            fingerprint,
            stored=True,
        )
    films = read_model(model.current())
    return films.select(
        "title", "mpaa", "director", "genres", "stars", "plot_summary", "votes"
    )
