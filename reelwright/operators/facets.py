"""Dashboard filters on year, MPAA rating and genre. Input films must have `genres` as an array."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.lists import contains_any
from reelwright.operators.joins import lookup_join
from reelwright.operators.quality import distinct_array_values
from reelwright.operators.ranking import with_global_row_number
from reelwright.runtime import broadcast_or_none, scratch_table, shuffle_partitions

ALL = "All"

# Inclusive bounds of the 'middle' duration bucket, in minutes.
MIDDLE_BAND_MINUTES = (90, 120)

# Canonical year format, as displayed in the filter. Values in any other format match no film.
_YEAR_PATTERN = r"0|-?[1-9][0-9]{0,9}"


@dataclass(frozen=True)
class Selection:
    """The values selected in each filter. 'All' disables a filter; an empty filter matches nothing."""

    years: Sequence[int | str] = (ALL,)
    mpaas: Sequence[str] = (ALL,)
    genres: Sequence[str] = (ALL,)

    def matches(self) -> Column:
        """Build a predicate that is true for films matching this selection."""
        predicate = F.lit(True)
        if ALL not in self.years:
            predicate &= F.col("year").isin(
                [
                    int(year)
                    for year in self.years
                    if re.fullmatch(_YEAR_PATTERN, str(year))
                ]
            )
        if ALL not in self.mpaas:
            predicate &= F.col("mpaa").isin(list(self.mpaas))
        if ALL not in self.genres:
            predicate &= contains_any(F.col("genres"), self.genres)
        return predicate


def join_selections(df: DataFrame, selections: DataFrame) -> DataFrame:
    """Return each row of `df` (films or their totals) once per matching saved selection, with its `filter_id`.

    This is an equi-join. Each selection is exploded into (year, MPAA rating, genre) join keys,
    with 'All' as a wildcard value, and each row into the few keys that can match it. The cost
    therefore scales with the number of matches, not the number of selections.
    """
    keyed_selections = selections.withColumn("_ticked", F.array_compact("genres"))
    for key_col, array_col in {
        "_year": "years",
        "_mpaa": "mpaas",
        "_genre": "genres",
    }.items():
        values = F.when(F.array_contains(array_col, ALL), F.lit([ALL])).otherwise(
            F.array_distinct(array_col)
        )
        keyed_selections = keyed_selections.withColumn(key_col, F.explode(values)).drop(
            array_col
        )

    def explode_with_wildcard(value: Column) -> Column:
        return F.explode(F.array(F.nullif(value, F.lit(ALL)), F.lit(ALL)))

    keyed_rows = (
        df.select(
            "*",
            F.posexplode(F.array_append(F.array_remove("genres", ALL), ALL)).alias(
                "_place", "_genre"
            ),
        )
        .withColumn("_year", explode_with_wildcard(F.col("year").cast("string")))
        .withColumn("_mpaa", explode_with_wildcard(F.col("mpaa")))
    )
    # A row matches a selection once per selected genre it has, so deduplicate by keeping only the first match.
    is_first_match = f"_genre = '{ALL}' OR _place = 0 OR NOT arrays_overlap(slice(genres, 1, _place), _ticked)"
    join_key = ["_year", "_mpaa", "_genre"]
    broadcast_selections = broadcast_or_none(keyed_selections)
    if broadcast_selections is not None:
        matches = keyed_rows.join(broadcast_selections, join_key)
    else:
        # Keys with the year wildcard each match a large fraction of the rows, so salt them to avoid skew.
        n_salts = F.when(
            F.col("_year") == ALL, shuffle_partitions(df.sparkSession)
        ).otherwise(1)
        salted_rows = keyed_rows.withColumn(
            "_salt", F.pmod(F.hash(*df.columns), n_salts)
        )
        matches = salted_rows.join(
            keyed_selections.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
            ),
            [*join_key, "_salt"],
        )
    return matches.filter(is_first_match).select("filter_id", *df.columns)


def group_by_selection_set(
    films: DataFrame, selections: DataFrame, salt_by: str
) -> tuple[DataFrame, DataFrame]:
    """Return the films matching any selection, once each with an `audience` key, and an (audience, filter_id) mapping.

    Films that match the same set of selections share an `audience` key. Expensive per-film work can be
    pre-aggregated by that key, so that only the aggregates are fanned out to the selections.
    """
    facets = F.struct("year", "mpaa", "genres").alias("_facets")
    matches = join_selections(
        films.select("year", "mpaa", "genres").distinct(), selections
    )
    filter_ids_by_facets = matches.groupBy(facets).agg(
        F.sort_array(F.collect_list("filter_id")).alias("filter_ids")
    )
    selection_sets = scratch_table(
        filter_ids_by_facets.withColumn("audience", F.xxhash64("filter_ids"))
    )
    filter_mapping = selection_sets.select(
        "audience", F.explode("filter_ids").alias("filter_id")
    ).distinct()
    matched_films = lookup_join(
        films.select("*", facets), selection_sets.drop("filter_ids"), "_facets", salt_by
    )
    return matched_films.drop("_facets"), filter_mapping


def facet_totals(
    films: DataFrame, middle_bounds: tuple[int, int] = MIDDLE_BAND_MINUTES
) -> DataFrame:
    """Pre-aggregate counts and sums by (year, mpaa, genres), so that most charts can read far fewer rows."""
    minutes = F.col("minutes")
    return films.groupBy("year", "mpaa", "genres").agg(
        F.count("*").alias("film_count"),
        F.sum("votes").alias("total_votes"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rating_count"),
        F.sum(minutes).alias("minutes_sum"),
        F.count(minutes).alias("minutes_count"),
        F.count_if(minutes < middle_bounds[0]).alias("short"),
        F.count_if(minutes.between(*middle_bounds)).alias("middle"),
        F.count_if(minutes > middle_bounds[1]).alias("long"),
    )


def total(name: str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(name), F.lit(0)).alias(name)


def mean(field: str, data_type: str = "double") -> Column:
    """Compute the mean 'rating' or 'minutes' from `facet_totals`. A decimal `data_type` rounds half up, only once."""
    dividend = F.sum(f"{field}_sum").cast(
        "double" if data_type == "double" else "decimal(20,1)"
    )
    return (
        F.try_divide(dividend, F.sum(f"{field}_count"))
        .cast(data_type)
        .alias(f"mean_{field}")
    )


def facet_values(films: DataFrame) -> DataFrame:
    """Return (facet, value, pos) for each filter option, ordering years numerically and strings by code point."""
    facet_arrays = {
        "year": F.array(F.col("year").cast("string")),
        "mpaa": F.array("mpaa"),
        "genre": F.col("genres"),
    }
    values = distinct_array_values(films, facet_arrays).toDF("facet", "value")
    numeric_year = F.when(F.col("facet") == "year", F.col("value").try_cast("int"))
    numbered = with_global_row_number(
        values, "pos", [numeric_year, "value"], within="facet"
    )
    return numbered.withColumn("pos", F.col("pos").cast("int"))


def facet_cube(totals: DataFrame) -> DataFrame:
    """Roll up `facet_totals` into counts, votes and means per (year, mpaa, genre), where null means all values."""
    # `cube` would count a film once per genre in the subtotals, so explode null as an extra value instead.
    for name, values in {
        "year": F.array("year"),
        "mpaa": F.array("mpaa"),
        "genre": F.col("genres"),
    }.items():
        totals = totals.withColumn(
            name, F.explode(F.concat(F.array_compact(values), F.array(F.lit(None))))
        )
    return totals.groupBy("year", "mpaa", "genre").agg(
        total("film_count"), total("total_votes"), mean("rating"), mean("minutes")
    )
