"""Cleaning rules for staged films. Together they run in a single scan with no shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.lists import sorted_distinct, split_list
from reelwright.functions.numbers import duration_minutes

UNKNOWN = "Unknown"
NOT_RATED = "Not Rated"
UNRATED_LABELS = (UNKNOWN, "Unrated")
IMPUTED_FIELDS = ("duration", "director", "stars")
REQUIRED_FIELDS = ("title", "genres", "plot_summary", "votes")


def _all_not_null_sql(fields: Sequence[str]) -> str:
    return " AND ".join(f"`{name}` IS NOT NULL" for name in fields)


def _is_unrated() -> Column:
    return F.col("mpaa").isNull() | F.col("mpaa").isin(*UNRATED_LABELS)


def ensure_column(df: DataFrame, name: str, default: Column) -> DataFrame:
    """Add column `name` with the value `default` unless it already exists."""
    return df if name in df.columns else df.withColumn(name, default)


def drop_incomplete(
    films: DataFrame, required: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Drop films with a null in any `required` field. Unlike `dropna`, this filter is pushed down to the scan."""
    return films.filter(_all_not_null_sql(required))


def fill_missing(films: DataFrame, fields: Sequence[str] = IMPUTED_FIELDS) -> DataFrame:
    """Replace nulls in the string `fields` with 'Unknown'. Empty strings are preserved."""
    return films.fillna(UNKNOWN, list(fields))


def merge_unrated(films: DataFrame) -> DataFrame:
    """Normalize null, 'Unknown' and 'Unrated' MPAA ratings to 'Not Rated'."""
    return films.withColumn(
        "mpaa", F.when(_is_unrated(), NOT_RATED).otherwise(F.col("mpaa"))
    )


def derive_minutes(films: DataFrame) -> DataFrame:
    """Derive `minutes` and its export format `minutes_text` from `duration`, overwriting them if present."""
    with_minutes = films.withColumn("minutes", duration_minutes(F.col("duration")))
    return with_minutes.withColumn(
        "minutes_text", F.coalesce(F.col("minutes").cast("string"), F.lit(UNKNOWN))
    )


def clean(staged: DataFrame) -> DataFrame:
    """Apply all cleaning rules. This transformation is idempotent."""
    return (
        staged.transform(drop_incomplete)
        .transform(derive_minutes)
        .transform(fill_missing)
        .transform(merge_unrated)
    )


def count_rows_per_rule(staged: DataFrame) -> DataFrame:
    """Return (rule, film_count): the number of rows each cleaning rule drops, or modifies among the retained rows."""
    is_complete = F.expr(_all_not_null_sql(REQUIRED_FIELDS))
    rules = {
        f"dropped_without_{name}": F.col(name).isNull() for name in REQUIRED_FIELDS
    }
    rules |= {"dropped": ~is_complete, "kept": is_complete}
    rules |= {
        f"filled_{name}": is_complete & F.col(name).isNull() for name in IMPUTED_FIELDS
    }
    rules["relabelled_mpaa"] = is_complete & _is_unrated()
    rules["without_minutes"] = (
        is_complete & duration_minutes(F.col("duration")).isNull()
    )
    counts = staged.agg(
        *(F.count_if(condition).alias(rule) for rule, condition in rules.items())
    )
    return counts.unpivot([], None, "rule", "film_count")


def parse_list_columns(films: DataFrame) -> DataFrame:
    """Parse `genres` into a sorted, deduplicated array and `stars` into an array that keeps order and duplicates."""
    return films.withColumns(
        {
            "genres": sorted_distinct(split_list(F.col("genres"))),
            "stars": split_list(F.col("stars")),
        }
    )
