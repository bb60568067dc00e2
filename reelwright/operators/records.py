"""Scope filtering, validation and type conversion for raw crawler records."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.numbers import staged_rating, parse_integer
from reelwright.schemas import FILM_FIELDS, TEXT_FIELDS

# Maximum string length, in code points, of each staging database column.
MAX_LENGTHS = {
    "title": 255,
    "duration": 10,
    "mpaa": 10,
    "genres": 255,
    "director": 100,
    "stars": 255,
}

_INTEGER_FIELDS = ("year", "votes")


@dataclass(frozen=True)
class CrawlScope:
    """Criteria for including a film in the catalogue. All bounds are inclusive."""

    title_type: str = "feature"
    released: tuple[date, date] = (date(2013, 1, 1), date(2024, 10, 5))
    rated: tuple[float, float] = (6.5, 10.0)
    language: str = "en"

    def covers(self) -> Column:
        """Return the filter condition for in-scope raw records. A null or NaN in any checked field excludes the record."""
        return (
            (F.col("title_type") == self.title_type)
            & F.col("release_date").between(*self.released)
            & F.col("rating").between(*self.rated)
            & F.array_contains("languages", self.language)
        )


def conform_to_schema(
    records: DataFrame, *passthrough_columns: str, blank_as_null: bool = False
) -> DataFrame:
    """Select `passthrough_columns` and the ten film fields cast to staging types. Values that fail to convert become null."""
    conversions = {
        name: parse_integer(F.col(name), FILM_FIELDS[name]) for name in _INTEGER_FIELDS
    }
    conversions["rating"] = staged_rating(F.col("rating"))
    if blank_as_null:
        conversions |= {name: F.nullif(name, F.lit("")) for name in TEXT_FIELDS}
    return records.select(*passthrough_columns, *FILM_FIELDS).withColumns(conversions)


def with_validation_errors(records: DataFrame) -> DataFrame:
    """Add `problems`: an array of the (column_name, problem) errors for which staging would reject the record."""
    checks = [
        (name, "too_long", F.length(name) > max_length)
        for name, max_length in MAX_LENGTHS.items()
    ]
    for name in _INTEGER_FIELDS:
        is_unparseable = (F.trim(name) != "") & parse_integer(
            F.col(name), FILM_FIELDS[name]
        ).isNull()
        checks.append((name, "not_a_number", is_unparseable))
    rating = F.col("rating")
    checks.append(("rating", "not_a_number", F.isnan(rating)))
    checks.append(
        (
            "rating",
            "out_of_range",
            rating.isNotNull() & ~F.isnan(rating) & staged_rating(rating).isNull(),
        )
    )
    errors = [
        F.when(
            is_invalid,
            F.struct(
                F.lit(name).alias("column_name"), F.lit(error_code).alias("problem")
            ),
        )
        for name, error_code, is_invalid in checks
    ]
    return records.withColumn("problems", F.array_compact(F.array(*errors)))
