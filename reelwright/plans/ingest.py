"""Jobs that ingest films from stored pages and crawler records, and read and write workbooks and databases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.numbers import displayed_count, parse_integer
from reelwright.operators.cleaning import REQUIRED_FIELDS
from reelwright.operators.merging import (
    last_per_key,
    find_new_rows,
    upsert,
    deduplicate,
)
from reelwright.operators.records import (
    CrawlScope,
    conform_to_schema,
    with_validation_errors,
)
from reelwright.plans.inputs import read_cleaned_films, read_workbook_files
from reelwright.runtime import materialise, resolve_output_dir, scratch_table
from reelwright.sources.database import (
    Database,
    append_rows,
    embedded_database,
    read_query,
)
from reelwright.sources.exports import invalid_cell_values, write_workbooks
from reelwright.sources.listings import extract_records, split_listing
from reelwright.sources.store import StoredSet, StoredTable
from reelwright.sources.tables import read_table, repartition_if_small
from reelwright.sources.workbooks import (
    summarise_load,
    read_sheets,
    scan_workbooks,
    parse_sheet_films,
    unreadable_files,
)

__all__ = [
    "split_listing_pages",
    "extract_film_fields",
    "crawl_to_staging",
    "crawl_scope_filter",
    "conform_records",
    "validate_records",
    "recover_vote_counts",
    "load_scraped_records",
    "upsert_ratings_and_votes",
    "load_workbooks",
    "workbook_load_report",
    "export_workbooks",
    "database_round_trip",
]

RESULT_KEY = ("page_id", "pos")


def open_staging(spark: SparkSession, data_dir: str, out_dir: str) -> StoredTable:
    """Open the staging table under `out_dir`, initialising it from `movies` if it doesn't exist."""
    staging = StoredTable(spark, f"{out_dir}/staging")
    staging.create_if_absent(read_table(spark, data_dir, "movies"))
    return staging


def _read_distinct_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        deduplicate(read_table(spark, data_dir, "listing_pages"), "page_id")
    )


def split_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stored listing pages into result items, flagging those that have a details dialog."""
    return split_listing(_read_distinct_pages(spark, data_dir))


def extract_film_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ten raw film fields from every result on the stored listing pages."""
    return extract_records(_read_distinct_pages(spark, data_dir))


def crawl_to_staging(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new titles from the stored listing pages to the staging table.

    Titles are deduplicated by keeping the earliest page and position. Returns the staged rows
    that came from pages. The job is idempotent: a rerun appends nothing.
    """
    staging = open_staging(spark, data_dir, resolve_output_dir(spark, out_dir))
    records = extract_records(read_table(spark, data_dir, "listing_pages", spread=True))
    staging.append(
        conform_to_schema(
            find_new_rows(records, staging.read(), "title", RESULT_KEY), *RESULT_KEY
        )
    )
    return staging.read().filter(F.col("page_id").isNotNull()).select(*records.columns)


def crawl_scope_filter(
    spark: SparkSession, data_dir: str, scope: CrawlScope = CrawlScope()
) -> DataFrame:
    """Filter the crawler records to `scope`: by default, well-rated recent feature films in English."""
    records = read_table(spark, data_dir, "scraped_records").filter(scope.covers())
    return records.select("record_id", "title", "release_date", "rating").distinct()


def conform_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the crawler records to the staging schema, converting blanks to nulls so that profiling counts them."""
    return conform_to_schema(
        read_table(spark, data_dir, "scraped_records"), "record_id", blank_as_null=True
    ).distinct()


def validate_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the crawler records into `accepted` and `quarantine` tables, and return the validation errors."""
    validated = materialise(
        with_validation_errors(
            deduplicate(read_table(spark, data_dir, "scraped_records"), "record_id")
        )
    )
    is_valid = F.size("problems") == 0
    with StoredSet(
        spark, f"{resolve_output_dir(spark, out_dir)}/validation"
    ).replacing() as output_tables:
        output_tables.write(
            {
                "accepted": validated.filter(is_valid).drop("problems"),
                "quarantine": validated.filter(~is_valid),
            }
        )
    return output_tables.read("quarantine").select("record_id", F.inline("problems"))


def recover_vote_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse display-formatted vote counts such as '(1.2K)'.

    These would otherwise load as null, causing the cleaning job to drop the film.
    """
    raw_votes = F.col("votes")
    records = read_table(spark, data_dir, "scraped_records").filter(
        parse_integer(raw_votes, "bigint").isNull()
    )
    recovered = records.select(
        "record_id",
        "title",
        raw_votes.alias("votes_text"),
        displayed_count(raw_votes).alias("votes"),
    )
    return recovered.dropna(subset="votes").distinct()


def load_scraped_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the first crawler record for each new title to the staging table, and return the table."""
    staging = open_staging(spark, data_dir, resolve_output_dir(spark, out_dir))
    records = read_table(spark, data_dir, "scraped_records")
    new_records = conform_to_schema(
        find_new_rows(records, staging.read(), "title", ["record_id"]), "record_id"
    )
    staging.append(new_records)
    return staging.read().select("movie_id", *new_records.columns)


def upsert_ratings_and_votes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update staged ratings and votes from each title's latest record, and insert new titles.

    Records are ordered by scrape time, so a late-arriving record never overwrites a newer one. The
    merged result replaces the staging table, with an `action` column recording each row's outcome.
    """
    staging = StoredTable(spark, f"{resolve_output_dir(spark, out_dir)}/staging")
    existing = (
        staging.read().drop("action")
        if staging.exists()
        else read_table(spark, data_dir, "movies")
    )
    records = read_table(spark, data_dir, "scraped_records").withColumn(
        "read_at", F.struct("scraped_at", "record_id")
    )
    latest = conform_to_schema(
        last_per_key(records, "title", ["read_at"]), "record_id", "read_at"
    )
    merged = staging.replace(
        upsert(existing, latest, "title", ["rating", "votes"], "read_at")
    )
    return merged.select("movie_id", "title", "year", "rating", "votes", "action")


def load_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the exported workbooks into typed film rows, and write a report of the unreadable files."""
    sheets = scratch_table(read_sheets(read_workbook_files(spark, data_dir)))
    StoredTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/unreadable_workbooks"
    ).replace(unreadable_files(sheets))
    return parse_sheet_films(sheets)


def workbook_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each workbook is readable, its film count and how many films lack a required field."""
    workbooks = read_workbook_files(spark, data_dir)
    return summarise_load(workbooks, read_sheets(workbooks))


def export_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the cleaned catalogue as .xlsx files for the dashboard, and return the films read back from them.

    Overwrites any previous export. A film with a value that is invalid in an Excel cell is excluded
    entirely and recorded, with the reason, in the export's `set_aside` table.
    """
    films = read_cleaned_films(spark, data_dir, spread=True).withColumn(
        "unfit", invalid_cell_values()
    )
    with StoredSet(
        spark, f"{resolve_output_dir(spark, out_dir)}/export"
    ).replacing() as export:
        export.table("set_aside").replace(films.select("movie_id", F.inline("unfit")))
        write_workbooks(
            films.filter(F.size("unfit") == 0), "movie_id", f"{export.folder}/workbooks"
        )
    return parse_sheet_films(
        read_sheets(scan_workbooks(spark, f"{export.folder}/workbooks"))
    ).drop("workbook_id", "row_no")


def database_round_trip(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    table: str = "movies",
) -> DataFrame:
    """Load the staging rows into a SQL database, and read back those with every required field.

    If `database` is omitted, a local session uses an embedded database for the duration of the job.
    """
    if database is None:
        with embedded_database(spark) as embedded_db:
            return materialise(database_round_trip(spark, data_dir, embedded_db, table))
    append_rows(read_table(spark, data_dir, "movies"), database, table, "movie_id")
    is_complete = " AND ".join(
        f"{database.quoted(name)} IS NOT NULL" for name in REQUIRED_FIELDS
    )
    return read_query(
        spark, database, f"SELECT * FROM {table} WHERE {is_complete}", "movie_id"
    )
