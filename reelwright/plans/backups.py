"""Jobs for on-demand and scheduled catalogue backups, and for restoring tables from them."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.operators.backups import (
    SUCCESS,
    BackupArchive,
    BackupFailedError,
    LogEntry,
    get_scheduled_backups,
)
from reelwright.runtime import create_literal_df, resolve_output_dir
from reelwright.sources.store import StoredTable
from reelwright.sources.tables import read_table

__all__ = [
    "full_backup",
    "back_up_changes",
    "restore_table",
    "first_planned_backup",
    "scheduled_backups",
]

CATALOGUE_TABLES = (
    "movies",
    "films",
    "films_genres",
    "genre_names",
    "films_stars",
    "star_names",
)
SCHEDULE_START = datetime(2024, 11, 1)


def open_archive(spark: SparkSession, out_dir: str | None = None) -> BackupArchive:
    """Open the catalogue's backup archive under `out_dir`."""
    return BackupArchive(spark, f"{resolve_output_dir(spark, out_dir)}/backups")


def _read_catalogue(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in CATALOGUE_TABLES}


def _backup_row_counts(archive: BackupArchive, entry: LogEntry) -> DataFrame:
    """Read a backup back and return each table's row count with the backup's name, type and status."""
    if entry.status != SUCCESS:
        raise BackupFailedError(entry.backup_name)
    backup = archive.open(entry.backup_name)
    count_dfs = (
        backup.read(name).agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name in CATALOGUE_TABLES
    )
    log_columns = {
        column: F.lit(getattr(entry, column))
        for column in ("backup_name", "backup_type", "status")
    }
    return reduce(DataFrame.union, count_dfs).withColumns(log_columns)


def full_backup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    at: datetime | None = None,
) -> DataFrame:
    """Take a logged, compressed backup of the staging and normalised tables.

    The backup is named after `at`, which defaults to the current UTC time.
    """
    archive = open_archive(spark, out_dir)
    return _backup_row_counts(
        archive, archive.full(_read_catalogue(spark, data_dir), at)
    )


def back_up_changes(
    spark: SparkSession, data_dir: str, out_dir: str, at: datetime | None = None
) -> DataFrame:
    """Take a differential backup of the rows that have changed since the latest full backup."""
    archive = open_archive(spark, out_dir)
    return _backup_row_counts(
        archive, archive.differential(_read_catalogue(spark, data_dir), at)
    )


def restore_table(
    spark: SparkSession, out_dir: str, table: str, as_of: datetime = datetime.max
) -> DataFrame:
    """Restore `table` to `restored/<table>` using only the backups under `out_dir`."""
    return open_archive(spark, out_dir).restore(
        table, StoredTable(spark, f"{out_dir}/restored/{table}"), as_of
    )


def first_planned_backup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Take the schedule's initial full backup, overwriting any earlier attempt."""
    return full_backup(spark, data_dir, out_dir, SCHEDULE_START)


def scheduled_backups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: datetime = SCHEDULE_START,
    end: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """Backfill the monthly and weekly backups of the crawler records, then expire old backups.

    These use a separate archive, `record_backups`. The table is append-only, so its snapshot at
    a past time is the rows scraped before that time. Returns one row per backup with its base
    backup, the number of rows it stores, and whether the cleanup at `end` retained it.
    """
    archive = BackupArchive(
        spark, f"{resolve_output_dir(spark, out_dir)}/record_backups"
    )
    records = read_table(spark, data_dir, "scraped_records")

    def get_snapshot(at: datetime) -> Mapping[str, DataFrame]:
        return {
            "scraped_records": records.filter(
                F.col("scraped_at") < F.lit(at.isoformat()).cast("timestamp_ntz")
            )
        }

    def summarise_backup(backup_type: str, at: datetime) -> tuple:
        name = archive.name(backup_type, at)
        metadata = archive.open(name).properties
        return (
            name,
            backup_type,
            metadata.get("base_name"),
            sum(metadata["rows"].values()),
            not metadata.get("expired"),
        )

    schedule = get_scheduled_backups(start, end)
    archive.catch_up(schedule, get_snapshot)
    archive.clean_up(end)
    schema = "backup_name string, backup_type string, base_name string, row_count bigint, kept boolean"
    return create_literal_df(
        spark, (summarise_backup(*backup) for backup in schedule), schema
    )
