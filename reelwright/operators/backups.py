"""Full and differential backups of a set of tables, with a backup log, restore and retention."""

from __future__ import annotations

import calendar
import logging
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from datetime import datetime, time, timedelta, timezone
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelwright.operators.snapshots import apply_diff, difference, compute_diffs
from reelwright.runtime import create_literal_df
from reelwright.sources.store import Edition, StoredSet, StoredTable

FULL = "FULL"
DIFFERENTIAL = "DIFFERENTIAL"
CLEANUP = "CLEANUP"
SUCCESS, FAILED = "Success", "Failed"

# Name format and retention period for each backup type.
NAME_FORMATS = {
    FULL: "{database}_Full_{at:%Y%m%d_%H%M}",
    DIFFERENTIAL: "{database}_Diff_{at:%Y%m%d_%H%M}",
}
RETENTION = {FULL: timedelta(days=60), DIFFERENTIAL: timedelta(days=14)}

_LOG_SCHEMA = "log_id bigint, backup_type string, backup_time timestamp_ntz, backup_name string, path string, status string"

logger = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]


class LogEntry(NamedTuple):
    log_id: int
    backup_type: str
    backup_time: datetime
    backup_name: str | None
    path: str
    status: str


class BackupFailedError(RuntimeError):
    """Raised when a backup that a job depends on is logged as failed."""


class BackupNotFoundError(LookupError):
    """Raised when no full backup is available as the base for a differential or a restore."""


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def get_scheduled_backups(start: datetime, end: datetime) -> list[tuple[str, datetime]]:
    """Return (type, time) per scheduled backup: full monthly on the 1st at 00:00, differential Sundays at 01:00."""
    days = [
        start.date() + timedelta(days=offset)
        for offset in range((end.date() - start.date()).days + 1)
    ]
    schedule = [(FULL, datetime.combine(day, time(0))) for day in days if day.day == 1]
    schedule += [
        (DIFFERENTIAL, datetime.combine(day, time(1)))
        for day in days
        if day.weekday() == calendar.SUNDAY
    ]
    return sorted(
        (backup for backup in schedule if start <= backup[1] <= end),
        key=lambda backup: backup[1],
    )


def _write_with_metrics(
    backup: Edition, tables: Tables, **metrics: Column
) -> dict[str, dict[str, int]]:
    """Write `tables` to `backup` and return the per-table sum of each of the `metrics`, observed in the same pass."""
    observations = {name: Observation() for name in tables}
    sums = [F.sum(expr).alias(metric) for metric, expr in metrics.items()]
    backup.write(
        {name: df.observe(observations[name], *sums) for name, df in tables.items()}
    )
    return {
        metric: {name: obs.get[metric] or 0 for name, obs in observations.items()}
        for metric in metrics
    }


class BackupArchive:
    """Manages the backups under one root folder. The log records every attempt and determines what is restored."""

    def __init__(
        self, spark: SparkSession, root: str, database: str = "Movies"
    ) -> None:
        self.spark = spark
        self.root = root
        self.database = database
        self.log = StoredTable(spark, f"{root}/log")
        self.entries = (
            sorted(LogEntry(*row) for row in self.log.read().collect())
            if self.log.exists()
            else []
        )

    def name(self, backup_type: str, backup_time: datetime) -> str:
        """Return the backup name for the given type and time."""
        return NAME_FORMATS[backup_type].format(database=self.database, at=backup_time)

    def open(self, name: str) -> Edition:
        """Open the named backup. Its `rows` property counts the rows stored (full) or added (differential) per table.

        A differential's `covered` property counts, per table, the base rows that appear in the diff.
        """
        return self._folder(name).current()

    def full(self, tables: Tables, backup_time: datetime | None = None) -> LogEntry:
        """Take a full backup labeled `backup_time` (default: now). Failures are logged and returned, not raised."""

        def write_full(backup: Edition) -> None:
            backup.properties.update(
                _write_with_metrics(backup, tables, rows=F.lit(1)),
                base_id=uuid.uuid4().hex,
            )

        return self._take(FULL, backup_time or _utc_now(), write_full)

    def differential(
        self,
        tables: Tables,
        backup_time: datetime | None = None,
        precomputed_diffs: Tables | None = None,
    ) -> LogEntry:
        """Like `full`, but store only each table's schema and its row-level diff against the latest full backup.

        Tables whose `difference` from that backup is supplied in `precomputed_diffs` are not compared again.
        """
        backup_time, precomputed_diffs = (
            backup_time or _utc_now(),
            precomputed_diffs or {},
        )

        def write_differential(backup: Edition) -> None:
            base_name = self._latest_full(backup_time)
            base = self.open(base_name)
            diffs = {
                name: (
                    precomputed_diffs[name]
                    if name in precomputed_diffs
                    else difference(base.read(name), df)
                )
                for name, df in tables.items()
            }
            rows_added = F.greatest(F.col("after") - F.col("before"), F.lit(0))
            metrics = _write_with_metrics(
                backup, diffs, rows=rows_added, covered=F.col("before")
            )
            backup.properties.update(
                metrics, base_id=base.properties["base_id"], base_name=base_name
            )

        return self._take(DIFFERENTIAL, backup_time, write_differential)

    def catch_up(
        self,
        schedule: Iterable[tuple[str, datetime]],
        get_snapshot: Callable[[datetime], Tables],
    ) -> None:
        """Backfill, in order, each scheduled backup not yet logged as successful. Failures are raised at the end.

        Consecutive differentials are diffed as a batch, so their snapshots are all requested up front.
        """
        completed, attempts = {
            entry.backup_name for entry in self.entries if entry.status == SUCCESS
        }, []
        pending = (backup for backup in schedule if self.name(*backup) not in completed)
        for backup_type, group in groupby(pending, key=lambda backup: backup[0]):
            if backup_type == FULL:
                attempts += [
                    self.full(get_snapshot(backup_time), backup_time)
                    for _, backup_time in group
                ]
            else:
                snapshots = {
                    backup_time: get_snapshot(backup_time) for _, backup_time in group
                }
                diffs_by_time = self._compare_together(snapshots)
                attempts += [
                    self.differential(tables, backup_time, diffs_by_time[backup_time])
                    for backup_time, tables in snapshots.items()
                ]
        if failed := [
            entry.backup_name for entry in attempts if entry.status == FAILED
        ]:
            raise BackupFailedError(", ".join(failed))

    def restore(
        self, table: str, target: StoredTable, as_of: datetime = datetime.max
    ) -> DataFrame:
        """Overwrite `target` with `table`, restored from the latest full backup and its latest differential."""
        base = self.open(self._latest_full(as_of))
        base_df = base.read(table)
        for entry in self._usable(DIFFERENTIAL, as_of):
            backup = self.open(entry.backup_name)
            # Match on id rather than name, because a full backup rerun under the same name is a different base.
            if (
                backup.properties["base_id"] == base.properties["base_id"]
                and table in backup.properties["rows"]
            ):
                covers_base = (
                    backup.properties.get("covered", {}).get(table)
                    == base.properties["rows"][table]
                )
                return target.replace(
                    apply_diff(base_df, backup.read(table), covers_base)
                )
        return target.replace(base_df)

    def clean_up(
        self, as_of: datetime, retention: Mapping[str, timedelta] = RETENTION
    ) -> None:
        """Expire backups whose retention period has elapsed. They keep their log entries but are never used again."""
        status = FAILED
        try:
            for backup_type, max_age in retention.items():
                for entry in self._usable(backup_type, as_of):
                    if as_of.date() - entry.backup_time.date() >= max_age:
                        self._expire(entry.backup_name)
            status = SUCCESS
        finally:
            self._record(CLEANUP, as_of, None, "N/A", status)

    def superseded(self) -> list[str]:
        """Return the data folders of expired and replaced backups, for housekeeping to delete."""
        names = {
            entry.backup_name
            for entry in self.entries
            if entry.backup_name and entry.status == SUCCESS
        }
        return [
            folder
            for name in sorted(names)
            for folder in self._folder(name).superseded()
        ]

    def _folder(self, name: str) -> StoredSet:
        return StoredSet(self.spark, f"{self.root}/{name}")

    def _usable(self, backup_type: str, as_of: datetime) -> Iterator[LogEntry]:
        """Yield the successful, unexpired backups of the given type up to `as_of`, newest first."""
        for entry in sorted(
            self.entries,
            key=lambda entry: (entry.backup_time, entry.log_id),
            reverse=True,
        ):
            is_candidate = (
                entry.backup_type == backup_type
                and entry.status == SUCCESS
                and entry.backup_time <= as_of
            )
            if is_candidate and not self.open(entry.backup_name).properties.get(
                "expired"
            ):
                yield entry

    def _latest_full(self, as_of: datetime) -> str:
        for entry in self._usable(FULL, as_of):
            return entry.backup_name
        raise BackupNotFoundError(f"{self.root} has no usable full backup")

    def _compare_together(
        self, snapshots: Mapping[datetime, Tables]
    ) -> dict[datetime, dict[str, DataFrame]]:
        """Batch-compute diffs, keyed by backup time, for tables whose base and schema match in multiple snapshots."""
        version_groups = defaultdict(dict)
        diffs_by_time = {backup_time: {} for backup_time in snapshots}
        try:
            for backup_time, tables in snapshots.items():
                for name, df in tables.items():
                    version_groups[
                        self._latest_full(backup_time), name, tuple(df.dtypes)
                    ][backup_time] = df
            for (base_name, name, _), versions in version_groups.items():
                if len(versions) > 1:
                    diffs = compute_diffs(
                        self.open(base_name).read(name), list(versions.values())
                    )
                    for backup_time, diff in zip(versions, diffs, strict=True):
                        diffs_by_time[backup_time][name] = diff
        except Exception:
            # Fall back to individual diffs, so that an unreadable snapshot fails only its own backup.
            logger.exception(
                "Could not compare the due backups together, so each is compared on its own"
            )
        return diffs_by_time

    def _expire(self, name: str) -> None:
        table_set = self._folder(name)
        with table_set.replacing("expired") as tombstone:
            tombstone.properties.update(table_set.current().properties, expired=True)

    def _take(
        self,
        backup_type: str,
        backup_time: datetime,
        write_fn: Callable[[Edition], None],
    ) -> LogEntry:
        name = self.name(backup_type, backup_time)
        table_set, status = self._folder(name), SUCCESS
        try:
            with table_set.replacing() as backup:
                write_fn(backup)
        except Exception:
            logger.exception("Backup %s failed", name)
            status = FAILED
        return self._record(backup_type, backup_time, name, table_set.path, status)

    def _record(
        self,
        backup_type: str,
        backup_time: datetime,
        name: str | None,
        path: str,
        status: str,
    ) -> LogEntry:
        entry = LogEntry(
            len(self.entries) + 1, backup_type, backup_time, name, path, status
        )
        self.log.append(create_literal_df(self.spark, [entry], _LOG_SCHEMA))
        self.entries.append(entry)
        return entry
