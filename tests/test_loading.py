"""Idempotency tests for the jobs that write the staging and cleaned tables."""

from datetime import datetime

import pytest

from reelwright.operators.cleaning import clean
from reelwright.operators.merging import find_new_rows
from reelwright.operators.quality import padded_rows
from reelwright.plans import ingest
from reelwright.runtime import create_literal_df
from reelwright.schemas import FILM_FIELDS
from reelwright.sources.store import StoredSet, StoredTable
from reelwright.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    collect_sorted_tuples,
    write_tables,
)
from tests.odd_catalogue import MOVIES, TABLES


def test_upsert_is_idempotent(spark, odd_dir, out_dir):
    first_df = ingest.upsert_ratings_and_votes(spark, odd_dir, out_dir)
    second_df = ingest.upsert_ratings_and_votes(spark, odd_dir, out_dir)
    assert {row.action for row in first_df.collect()} == {"inserted", "updated", "kept"}
    assert {row.action for row in second_df.collect()} == {"kept"}
    assert_same_rows(
        collect_dicts(second_df.drop("action")), collect_dicts(first_df.drop("action"))
    )
    assert (
        FILM_FIELDS.items()
        <= dict(StoredTable(spark, f"{out_dir}/staging").read().dtypes).items()
    )


def test_upsert_ignores_late_arriving_stale_record(spark, tmp_path, out_dir):
    def upsert(day, votes):
        record = {
            "record_id": 1,
            "scraped_at": datetime(2024, 12, day),
            "title": "Heat",
            "votes": votes,
        }
        data_dir = write_tables(
            tmp_path,
            movies=[{"movie_id": 1, "title": "Heat"}],
            scraped_records=[record],
        )
        return collect_sorted_tuples(
            ingest.upsert_ratings_and_votes(spark, data_dir, out_dir).select(
                "votes", "action"
            )
        )

    assert upsert(10, "5000") == [(5000, "updated")]
    assert upsert(1, "100") == [(5000, "kept")]
    assert upsert(11, "5001") == [(5001, "updated")]


def test_loaders_share_staging_table_without_duplicate_titles(spark, odd_dir, out_dir):
    for loader in (
        ingest.crawl_to_staging,
        ingest.upsert_ratings_and_votes,
        ingest.load_scraped_records,
    ):
        loader(spark, odd_dir, out_dir)
    titles = [
        row.title
        for row in StoredTable(spark, f"{out_dir}/staging")
        .read()
        .dropna(subset="title")
        .collect()
    ]
    assert len(titles) == len(set(titles)) and {"Film 0", "Tom & Jo", "Twice"} <= set(
        titles
    )


def test_composite_key_distinguishes_remakes(spark):
    def create_keyed_df(rows):
        films_df = create_literal_df(spark, rows, "id int, title string, year int")
        return films_df.selectExpr("id", "struct(title, year) AS film")

    incoming_df = create_keyed_df(
        [(1, "Heat", 1986), (3, "Heat", 1995), (2, "Heat", 1995), (4, "Heat", None)]
    )
    assert collect_sorted_tuples(
        find_new_rows(
            incoming_df, create_keyed_df([(0, "Heat", 1986)]), "film", ["id"]
        ).select("id")
    ) == [(2,), (4,)]


def test_each_record_is_accepted_or_quarantined_unchanged(spark, odd_dir, out_dir):
    invalid_ids = {
        row.record_id
        for row in ingest.validate_records(spark, odd_dir, out_dir).collect()
    }
    snapshot = StoredSet(spark, f"{out_dir}/validation").current()
    quarantined_df = snapshot.read("quarantine").drop("problems")
    assert {row.record_id for row in quarantined_df.collect()} == invalid_ids
    source_df = read_table(spark, odd_dir, "scraped_records").distinct()
    assert_same_rows(
        collect_dicts(snapshot.read("accepted").union(quarantined_df)),
        collect_dicts(source_df),
    )


def test_clean_is_idempotent(spark, data_dir):
    cleaned_df = clean(read_table(spark, data_dir, "movies"))
    assert_same_rows(collect_dicts(clean(cleaned_df)), collect_dicts(cleaned_df))


def test_whitespace_audit_can_ignore_trailing_spaces(spark):
    df = create_literal_df(spark, [(" a",), ("b ",), (None,)], "title string")
    assert collect_sorted_tuples(padded_rows(df, ["title"], trailing=False)) == [
        (" a",)
    ]
