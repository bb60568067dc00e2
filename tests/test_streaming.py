import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from reelwright.operators.cleaning import clean
from reelwright.operators.merging import first_per_key
from reelwright.operators.records import conform_to_schema
from reelwright.plans import ingest
from reelwright.sources.store import StoredTable
from reelwright.sources.tables import read_table
from reelwright.streaming import backfills, backfills_sql, handlers, keys
from reelwright.streaming.feeds import NUM_MICRO_BATCHES, FileStreamSource
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)


@pytest.fixture
def feed(spark, out_dir):
    return FileStreamSource(
        spark,
        "scraped_records",
        f"{out_dir}/inbox",
        f"{out_dir}/checkpoint",
        max_files_per_batch=1,
    )


@pytest.fixture
def deliver(spark, odd_dir, feed):
    def write_to_inbox(condition):
        read_table(spark, odd_dir, "scraped_records").filter(condition).write.parquet(
            feed.inbox, mode="append"
        )

    return write_to_inbox


def make_failing_handler(handler):
    def handle_then_fail(batch_df, label):
        handler(batch_df, label)
        raise InterruptedError("stopped by the test")

    return handle_then_fail


def test_out_of_order_and_overlapping_batches_are_deduplicated(
    spark, odd_dir, out_dir, feed, deliver
):
    records_table = StoredTable(spark, f"{out_dir}/records")
    for condition in ("record_id > 20", "record_id < 40", "record_id < 0"):
        deliver(condition)
    feed.catch_up(handlers.store_records(records_table))
    assert len(list(Path(records_table.path).iterdir())) == 3
    assert_same_rows(
        collect_dicts(records_table.read()),
        run_sql(odd_dir, backfills_sql.INGESTED_RECORDS),
    )


def test_batch_replayed_after_crash_is_not_double_counted(
    spark, odd_dir, out_dir, feed, deliver
):
    profile_table = StoredTable(spark, f"{out_dir}/profile")
    handler = handlers.track_missing_values(
        StoredTable(spark, f"{out_dir}/seen"), profile_table
    )
    deliver("record_id < 20")
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        feed.catch_up(make_failing_handler(handler))
    deliver("record_id > -10")
    feed.catch_up(handler)
    assert_same_rows(
        collect_dicts(profile_table.read()),
        run_sql(odd_dir, backfills_sql.MISSING_VALUES_BY_DAY),
    )


def test_crash_between_writes_within_batch_loses_no_data(
    spark, odd_dir, out_dir, feed, deliver, monkeypatch
):
    profile_table = StoredTable(spark, f"{out_dir}/profile")
    handler = handlers.track_missing_values(
        StoredTable(spark, f"{out_dir}/seen"), profile_table
    )
    deliver("true")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(handlers, "add_to_totals", lambda *_: None)
        feed.catch_up(make_failing_handler(handler))
    assert not profile_table.exists()
    feed.catch_up(handler)
    assert_same_rows(
        collect_dicts(profile_table.read()),
        run_sql(odd_dir, backfills_sql.MISSING_VALUES_BY_DAY),
    )


def test_first_record_per_title_is_kept_after_checkpoint_loss(
    spark, odd_dir, out_dir, feed, deliver
):
    staging_table = ingest.open_staging(spark, odd_dir, out_dir)
    deliver("record_id < 0")
    feed.catch_up(handlers.stage_new_titles(staging_table))
    deliver("record_id >= 0")
    FileStreamSource(
        spark, feed.table, feed.inbox, f"{out_dir}/new_checkpoint"
    ).catch_up(handlers.stage_new_titles(staging_table))
    inserted_df = staging_table.read().filter("record_id IS NOT NULL").drop("movie_id")
    assert_same_rows(
        collect_dicts(inserted_df), run_sql(odd_dir, backfills_sql.NEW_TITLES)
    )


def test_backfill_is_idempotent(spark, odd_dir, out_dir):
    backfills.stream_yearly_trend(spark, odd_dir, out_dir)
    rerun_df = backfills.stream_yearly_trend(spark, odd_dir, out_dir)
    assert_same_rows(
        collect_dicts(rerun_df), run_sql(odd_dir, backfills_sql.TITLES_BY_YEAR)
    )
    assert len(list(Path(out_dir, "counted_titles").iterdir())) == NUM_MICRO_BATCHES


def test_partially_written_batch_is_not_processed_until_complete(
    spark, odd_dir, out_dir, feed
):
    staging_table = ingest.open_staging(spark, odd_dir, out_dir)
    records_df = read_table(spark, odd_dir, "scraped_records")
    retitled_df = records_df.withColumn(
        "title", F.when(F.col("record_id") > 10, "Late").otherwise("Early")
    )
    handler = handlers.stage_new_titles(staging_table)
    with pytest.raises(StreamingQueryException):
        feed.replay(retitled_df, "record_id", make_failing_handler(handler))
    # Simulate a partial write: the second batch covers IDs 1 to 29, but only its last row was written.
    retitled_df.filter("record_id = 29").write.parquet(f"{feed.inbox}/00000002-part")
    feed.replay(retitled_df, "record_id", handler)
    assert collect_sorted_tuples(
        staging_table.read().dropna(subset="record_id").select("record_id")
    ) == [(-20,), (15,)]


def test_late_arriving_file_with_old_mtime_is_processed(
    spark, odd_dir, out_dir, feed, deliver
):
    records_table = StoredTable(spark, f"{out_dir}/records")
    deliver("record_id < 20")
    feed.catch_up(handlers.store_records(records_table))
    processed_files = set(Path(feed.inbox).iterdir())
    deliver("record_id >= 20")
    for late_file in set(Path(feed.inbox).iterdir()) - processed_files:
        os.utime(late_file, (late_file.stat().st_mtime - 30 * 86400,) * 2)
    feed.catch_up(handlers.store_records(records_table))
    assert_same_rows(
        collect_dicts(records_table.read()),
        run_sql(odd_dir, backfills_sql.INGESTED_RECORDS),
    )


def test_title_is_excluded_when_first_result_has_no_votes(spark, odd_dir):
    catalogue_df = backfills.stream_pages_to_catalogue(spark, odd_dir)
    assert collect_sorted_tuples(
        catalogue_df.select("title", "page_id", "year", "mpaa", "minutes")
    ) == [
        ("", 3, None, "Not Rated", 120),
        ("Film 0", 3, 2020, "R", 90),
        ("Tom & Jo", 0, 2020, "R", 90),
    ]


def test_streaming_catalogue_matches_batch_catalogue(spark, sample_dir):
    streamed_df = backfills.stream_pages_to_catalogue(spark, sample_dir)
    deduplicated_df = first_per_key(
        ingest.extract_film_fields(spark, sample_dir), "title", ["page_id", "pos"]
    )
    assert_same_rows(
        collect_dicts(streamed_df),
        collect_dicts(
            clean(conform_to_schema(deduplicated_df, "page_id")).select(
                streamed_df.columns
            )
        ),
    )


def test_small_batch_key_lookup_scans_few_files_as_table_grows(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(keys, "MAX_LOOSE_WRITES", 2)
    monkeypatch.setattr(keys, "KEYS_PER_PARTITION", 50)

    def make_titles_df(*range_args):
        return spark.range(*range_args, numPartitions=1).selectExpr(
            "concat('Film ', id) AS title", "id"
        )

    table = StoredTable(spark, f"{out_dir}/titles")
    scanned_file_counts = []
    table.replace(make_titles_df(1500))
    for new_id in range(1500, 1518):
        batch_df = make_titles_df(new_id - 1, new_id + 1).union(
            make_titles_df(new_id - 1500, new_id - 1499)
        )
        scanned_file_counts.append(
            len(keys.find_existing_keys(table, batch_df, "title").inputFiles())
        )
        assert collect_sorted_tuples(
            handlers.append_new_keys(
                table, batch_df, "title", ["id"], str(new_id)
            ).select("id")
        ) == [(new_id,)]
    assert (
        max(scanned_file_counts)
        <= 9
        < len(list(Path(table.path, "keys-title").rglob("*.parquet")))
    )
    active_files = keys.find_existing_keys(
        table, make_titles_df(1518), "title"
    ).inputFiles()
    superseded_runs = keys.list_superseded_runs(table, "title")
    assert superseded_runs and not any(
        f"keys-title/{Path(folder).name}/" in file
        for folder in superseded_runs
        for file in active_files
    )

    table.replace(make_titles_df(5))
    assert keys.find_existing_keys(table, make_titles_df(10), "title").count() == 5
