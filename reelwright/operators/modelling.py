"""Conversion between flat film records and the normalised model: one fact table, four dimensions, two bridge tables."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.lists import concat_distinct_names, split_list
from reelwright.operators.joins import (
    HotKeys,
    fits_broadcast,
    hot_key_threshold,
    lookup_join,
)
from reelwright.operators.quality import distinct_array_values, find_orphans
from reelwright.operators.ranking import with_global_row_number, allocate_id_ranges
from reelwright.runtime import create_literal_df, run_concurrently, scratch_table
from reelwright.sources.store import Edition, StoredSet, StoredTable

FACT_FIELDS = (
    "title",
    "year",
    "duration",
    "rating",
    "plot_summary",
    "votes",
    "minutes",
)

_ID_GAP_BITS = 40


@dataclass(frozen=True)
class Dimension:
    """A dimension table of (`<member>_id`, `<member>`), built from the film column of the same name."""

    table: str
    member: str
    is_list: bool = False

    @property
    def key(self) -> str:
        return f"{self.member}_id"

    @property
    def bridge(self) -> str:
        return f"films_{self.table}"

    @property
    def bridge_key(self) -> str:
        return f"{self.bridge}_id"

    def entries(self) -> Column:
        """Return a film's members of this dimension as an array, in their original spelling."""
        return split_list(F.col(self.table)) if self.is_list else F.array(self.table)


MPAA = Dimension("mpaa", "mpaa")
DIRECTOR = Dimension("director", "director")
GENRES = Dimension("genres", "genre", is_list=True)
STARS = Dimension("stars", "star", is_list=True)
SCALAR_DIMENSIONS = (MPAA, DIRECTOR)
LIST_DIMENSIONS = (GENRES, STARS)
DIMENSIONS = SCALAR_DIMENSIONS + LIST_DIMENSIONS

PRIMARY_KEYS = {
    **{dimension.table: dimension.key for dimension in DIMENSIONS},
    "films": "films_id",
    **{dimension.bridge: dimension.bridge_key for dimension in LIST_DIMENSIONS},
}
PARENTS = {
    "films": ("mpaa", "director"),
    "films_genres": ("films", "genres"),
    "films_stars": ("films", "stars"),
}


@dataclass(frozen=True)
class JoinHints:
    """Statistics reused across a model's joins: whether each table `fits` in a broadcast, and the `hot` keys."""

    fits: Mapping[str, bool]
    hot: HotKeys | None = None


NO_HINTS = JoinHints({})


class ModelIntegrityError(RuntimeError):
    """A written model failed its key constraint checks and was not published."""


def assign_member_ids(
    films: DataFrame, dimensions: Sequence[Dimension], counted: bool = False
) -> DataFrame:
    """Return (dimension, name, member_id) for several dimensions in one scan, with ids assigned in name order.

    If `counted`, add a `mentions` column with the number of times each member occurs in `films`.
    """
    values = distinct_array_values(
        films,
        {dimension.member: dimension.entries() for dimension in dimensions},
        counted,
    )
    members = values.withColumnsRenamed({"label": "dimension", "value": "name"})
    return with_global_row_number(members, "member_id", ["name"], within="dimension")


def write_dimensions(
    films: DataFrame,
    dimensions: Sequence[Dimension],
    version: Edition,
    members: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Write each dimension as a table, so that its actual size determines the join strategy.

    Pass `members` with ids already assigned to avoid another scan of `films`.
    """
    if members is None:
        members = assign_member_ids(films, dimensions)

    def build_dimension_table(dimension: Dimension) -> DataFrame:
        dimension_df = members.filter(F.col("dimension") == dimension.member)
        return dimension_df.select(
            F.col("member_id").alias(dimension.key),
            F.col("name").alias(dimension.member),
        )

    return version.write(
        {dimension.table: build_dimension_table(dimension) for dimension in dimensions}
    )


def find_id_offset(key: str, *tables: DataFrame) -> int:
    """Return an id followed by a large range of `key` values unused in `tables`: the maximum, unless it risks overflow."""
    ids = reduce(DataFrame.union, (table.select(key) for table in tables))
    max_id = ids.agg(F.max(key)).first()[0] or 0
    if max_id < 2**63 - 2**_ID_GAP_BITS:
        return max_id
    used_ranges = ids.select(
        F.shiftright(key, _ID_GAP_BITS).alias("stretch")
    ).distinct()
    free_ranges = used_ranges.withColumn("stretch", F.col("stretch") - 1).subtract(
        used_ranges
    )
    return (free_ranges.agg(F.max("stretch")).first()[0] << _ID_GAP_BITS) - 1


def find_new_members(
    stored: DataFrame, films: DataFrame, dimension: Dimension, *bridges: DataFrame
) -> DataFrame:
    """Return the members in `films` missing from the `stored` dimension, with ids unused by it or by `bridges`."""
    candidates = films.select(
        F.explode(dimension.entries()).alias(dimension.member)
    ).distinct()
    new_members = candidates.join(stored, dimension.member, "left_anti")
    id_offset = find_id_offset(dimension.key, stored, *bridges)
    return with_global_row_number(
        new_members, dimension.key, [dimension.member], after=id_offset
    )


def group_members_ignoring_case(films: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the most common spelling, spelling count and film count for each lower-cased member."""
    entries_df = films.select(
        dimension.entries().alias("written"),
        F.lower(dimension.table).alias(dimension.table),
    )
    # Append each film's distinct lower-case keys to its entries, so films can be counted without a film id.
    entries_and_keys = F.concat("written", F.array_distinct(dimension.entries()))
    exploded_df = entries_df.select(
        F.size("written").alias("size"), F.posexplode(entries_and_keys)
    )
    is_entry = F.col("pos") < F.col("size")
    spelling_counts = exploded_df.groupBy(F.col("col").alias("spelling")).agg(
        F.count_if(is_entry).alias("uses"), F.count_if(~is_entry).alias("films")
    )
    return spelling_counts.groupBy(
        F.lower("spelling").alias(f"{dimension.member}_key")
    ).agg(
        F.min_by("spelling", F.struct(-F.col("uses"), "spelling")).alias(
            dimension.member
        ),
        F.count_if(F.col("uses") > 0).alias("spellings"),
        F.sum("films").alias("film_count"),
    )


def outline(
    films: DataFrame,
    key: Sequence[str],
    dimensions: Sequence[Dimension],
    stored: bool = False,
) -> DataFrame:
    """Project `films` to its unique `key`, as the struct `film_key`, and the columns for `dimensions`.

    Assigning ids and building bridges take several scans, which shouldn't read the plot summaries. The
    projection is therefore materialised, unless `films` is a `stored` table, where column pruning applies.
    """
    projected_df = films.select(
        F.struct(*key).alias("film_key"), *(dimension.table for dimension in dimensions)
    )
    return projected_df if stored else scratch_table(projected_df)


def assign_film_ids(
    projected_df: DataFrame, bridge_dimensions: Sequence[Dimension] = ()
) -> DataFrame:
    """Add `films_id` and, for each of `bridge_dimensions`, the id of the film's first bridge row."""
    link_counts = {
        dimension.bridge_key: F.size(dimension.entries())
        for dimension in bridge_dimensions
    }
    return allocate_id_ranges(
        projected_df, ["film_key"], {"films_id": F.lit(1), **link_counts}
    )


def _find_hot_member_keys(members: DataFrame, version: Edition) -> HotKeys:
    """Return a function giving the hashed names and ids of the most frequent `members`, cached for a build's joins.

    `members` must have a `mentions` column. The id hashes are also saved in the properties of
    `version`, for the joins that read the model back.
    """

    @cache
    def collect_hot_key_hashes() -> list[int]:
        threshold = hot_key_threshold(members)
        # Every film has exactly one age rating, so the MPAA mentions sum to the film count.
        n_films = (
            members.filter(F.col("dimension") == MPAA.member)
            .agg(F.sum("mentions"))
            .scalar()
        )
        hot_members = members.filter(
            F.col("mentions") >= F.greatest(threshold * n_films, F.lit(2))
        )
        top_members = hot_members.orderBy(F.desc("mentions")).limit(
            int(len(DIMENSIONS) / threshold)
        )
        hash_rows = top_members.selectExpr(
            "dimension", "xxhash64(member_id) AS id", "xxhash64(name) AS name"
        ).collect()
        hot_ids = {
            dimension.table: [
                row.id for row in hash_rows if row.dimension == dimension.member
            ]
            for dimension in DIMENSIONS
        }
        version.properties.update(hot_ids=hot_ids)
        return [key_hash for row in hash_rows for key_hash in (row.id, row.name)]

    return collect_hot_key_hashes


def _read_join_hints(version: Edition, dimension: Dimension) -> JoinHints:
    """Return the hints saved when `version` was built, for joins on one dimension's ids."""
    hot_ids = version.properties.get("hot_ids")
    hot_keys = (lambda: hot_ids[dimension.table]) if hot_ids else None
    return JoinHints(version.properties.get("fits_broadcast", {}), hot_keys)


def with_keys(
    films: DataFrame,
    numbered: DataFrame,
    tables: Mapping[str, DataFrame],
    hints: JoinHints = NO_HINTS,
) -> DataFrame:
    """Add `films_id`, `mpaa_id` and `director_id`, and cast `rating` to double to match the fact table."""
    for dimension in SCALAR_DIMENSIONS:
        members = tables[dimension.table]
        can_broadcast = hints.fits.get(dimension.table)
        numbered = lookup_join(
            numbered,
            members,
            dimension.member,
            "films_id",
            "left",
            hints.hot,
            can_broadcast,
        )
    join_key = F.struct(*numbered.select("film_key.*").columns)
    fact_df = films.withColumns(
        {"film_key": join_key, "rating": F.col("rating").cast("double")}
    )
    return fact_df.join(
        numbered.select("film_key", "films_id", MPAA.key, DIRECTOR.key), "film_key"
    )


def build_bridge_rows(
    numbered: DataFrame,
    dimension: Dimension,
    members: DataFrame,
    hints: JoinHints = NO_HINTS,
) -> DataFrame:
    """Return (bridge id, films_id, member id, film_key, member) for each list entry, including duplicates."""
    exploded_df = numbered.select(
        "*", F.posexplode(dimension.entries()).alias("pos", dimension.member)
    )
    bridge_id = (F.col(dimension.bridge_key) + F.col("pos")).alias(dimension.bridge_key)
    bridge_df = lookup_join(
        exploded_df,
        members,
        dimension.member,
        "films_id",
        hot=hints.hot,
        fits=hints.fits.get(dimension.table),
    )
    return bridge_df.select(
        bridge_id, "films_id", dimension.key, "film_key", dimension.member
    )


def measure_integrity(
    tables: Mapping[str, DataFrame], hints: JoinHints = NO_HINTS
) -> DataFrame:
    """Return each model table's row count, distinct id count, maximum id and count of rows with a null or dangling foreign key."""

    @cache
    def get_parent_keys(parent: str) -> tuple[DataFrame, bool]:
        keys = tables[parent].selectExpr(PRIMARY_KEYS[parent], f"true AS in_{parent}")
        return keys, (
            hints.fits[parent] if parent in hints.fits else fits_broadcast(keys)
        )

    def flag_orphans(name: str) -> DataFrame:
        df, parents = tables[name], PARENTS.get(name, ())
        for parent in parents:
            parent_keys, can_broadcast = get_parent_keys(parent)
            df = lookup_join(
                df,
                parent_keys,
                PRIMARY_KEYS[parent],
                PRIMARY_KEYS[name],
                "left",
                hints.hot,
                can_broadcast,
            )
        is_orphan = " OR ".join(f"in_{parent} IS NULL" for parent in parents) or "false"
        return df.selectExpr(
            f"'{name}' AS table_name",
            f"{PRIMARY_KEYS[name]} AS id",
            f"{is_orphan} AS is_orphan",
        )

    # Add a placeholder row of nulls per table, so that empty tables still appear in the report.
    placeholders = [(name, None, None) for name in PRIMARY_KEYS]
    placeholder_df = create_literal_df(
        tables["films"].sparkSession,
        placeholders,
        "table_name string, id bigint, is_orphan boolean",
    )
    return (
        reduce(DataFrame.union, map(flag_orphans, PRIMARY_KEYS), placeholder_df)
        .groupBy("table_name")
        .agg(
            F.count("is_orphan").alias("row_count"),
            F.count_distinct("id").alias("distinct_ids"),
            F.coalesce(F.max("id"), F.lit(0)).alias("max_id"),
            F.count_if("is_orphan").alias("orphans"),
        )
    )


def _raise_on_key_violations(table_names: DataFrame) -> None:
    if invalid_tables := sorted(name for (name,) in table_names.distinct().collect()):
        raise ModelIntegrityError(f"Keys don't hold in: {', '.join(invalid_tables)}")


def _validate_integrity(tables: Mapping[str, DataFrame], integrity: DataFrame) -> None:
    member_dfs = (
        tables[dimension.table].select(F.lit(dimension.table), dimension.member)
        for dimension in DIMENSIONS
    )
    members = reduce(DataFrame.union, member_dfs).toDF("table_name", "name")
    duplicate_members = (
        members.groupBy("table_name", "name").count().filter("count > 1")
    )
    violations = integrity.filter(
        "row_count <> distinct_ids OR row_count <> max_id OR orphans > 0"
    )
    _raise_on_key_violations(
        violations.select("table_name").union(duplicate_members.select("table_name"))
    )


def write_model(
    films: DataFrame,
    key: Sequence[str],
    target: StoredSet,
    label: str = "",
    stored: bool = False,
) -> Edition:
    """Normalise cleaned `films`, unique on `key`, and replace the seven tables at `target`.

    Key constraints are checked on the written tables, and the results saved as `integrity`. On a
    violation, `ModelIntegrityError` is raised and the previous version stays current. Set `stored`
    if `films` is a stored table, to avoid writing a scratch copy of it.
    """
    with target.replacing(label) as version:
        projected_df = outline(films, key, DIMENSIONS, stored)
        members = assign_member_ids(projected_df, DIMENSIONS, counted=True)
        tables = write_dimensions(projected_df, DIMENSIONS, version, members)
        version.properties.update(
            fits_broadcast={
                name: fits_broadcast(table) for name, table in tables.items()
            }
        )
        hints = JoinHints(
            version.properties["fits_broadcast"],
            _find_hot_member_keys(members, version),
        )
        numbered = scratch_table(assign_film_ids(projected_df, LIST_DIMENSIONS))
        fact_df = with_keys(films, numbered, tables, hints).select(
            "films_id", MPAA.key, DIRECTOR.key, *FACT_FIELDS
        )
        bridges = {
            dimension.bridge: build_bridge_rows(
                numbered, dimension, tables[dimension.table], hints
            ).drop("film_key", dimension.member)
            for dimension in LIST_DIMENSIONS
        }
        tables |= version.write({"films": fact_df, **bridges})
        _validate_integrity(
            tables, version.table("integrity").replace(measure_integrity(tables, hints))
        )
    return version


def _stage_new_rows(
    films: DataFrame, key: str, stored: Mapping[str, DataFrame], load: Edition
) -> dict[str, DataFrame]:
    """Stage in `load` the rows that `films` adds to each of the `stored` tables."""
    new_members = {
        dimension.table: find_new_members(
            stored[dimension.table], films, dimension, stored[dimension.bridge]
        )
        for dimension in LIST_DIMENSIONS
    }
    staged_members = load.write(new_members)
    id_offsets = {
        dimension.bridge_key: find_id_offset(
            dimension.bridge_key, stored[dimension.bridge]
        )
        for dimension in LIST_DIMENSIONS
    }
    id_offsets["films_id"] = find_id_offset(
        "films_id",
        stored["films"],
        *(stored[dimension.bridge] for dimension in LIST_DIMENSIONS),
    )
    relative_ids = assign_film_ids(
        outline(films, [key], LIST_DIMENSIONS), LIST_DIMENSIONS
    )
    numbered = scratch_table(
        relative_ids.withColumns(
            {name: F.col(name) + offset for name, offset in id_offsets.items()}
        )
    )

    fact_df = films.join(numbered.select("film_key.*", "films_id"), key).withColumn(
        "rating", films.rating.cast("double")
    )
    new_rows = {"films": fact_df.select("films_id", key, *FACT_FIELDS)}
    for dimension in LIST_DIMENSIONS:
        bridge_df = build_bridge_rows(
            numbered,
            dimension,
            stored[dimension.table].unionByName(staged_members[dimension.table]),
        )
        new_rows[dimension.bridge] = bridge_df.drop("film_key", dimension.member)
    return staged_members | load.write(new_rows)


def _validate_append(
    stored: Mapping[str, DataFrame], staged: Mapping[str, DataFrame]
) -> None:
    """Raise if appending the `staged` rows would leave duplicate primary keys or add orphaned bridge rows."""
    ids = {
        name: df.select(PRIMARY_KEYS[name]).union(
            staged[name].select(PRIMARY_KEYS[name])
        )
        for name, df in stored.items()
    }
    violations = [
        df.groupBy(df.columns).count().filter("count > 1").select(F.lit(name))
        for name, df in ids.items()
    ]
    violations += [
        find_orphans(
            staged[dimension.bridge],
            dimension.bridge_key,
            ids[parent],
            PRIMARY_KEYS[parent],
        ).select(F.lit(dimension.bridge))
        for dimension in LIST_DIMENSIONS
        for parent in PARENTS[dimension.bridge]
    ]
    _raise_on_key_violations(reduce(DataFrame.union, violations))


def append_new_films(
    films: DataFrame, key: str, tables: Mapping[str, StoredTable], staging: StoredSet
) -> None:
    """Append the cleaned `films` with new titles to the film, genre, star and bridge `tables`.

    Existing rows never change, and new ids never collide with dangling foreign keys. All new rows are
    first staged and validated as a single load, then appended under that load's label. This makes
    the append idempotent: the next call completes an interrupted load without creating duplicates.
    """

    def commit_load(load: Edition) -> None:
        run_concurrently(
            staging.spark,
            lambda name: tables[name].append(load.read(name), load.properties["label"]),
            tables,
        )

    if staging.exists():
        commit_load(staging.current())
    stored = {name: table.read() for name, table in tables.items()}
    new_films = scratch_table(films.join(stored["films"], "title", "left_anti"))
    if not new_films.isEmpty():
        with staging.replacing() as load:
            _validate_append(stored, _stage_new_rows(new_films, key, stored, load))
            load.properties.update(label=uuid.uuid4().hex)
        commit_load(load)


def with_dimension_names(
    films: DataFrame,
    dimension: Dimension,
    bridge_df: DataFrame,
    members: DataFrame,
    hints: JoinHints = NO_HINTS,
) -> DataFrame:
    """Denormalise a list dimension into `films` as a string of distinct member names, or null if there are none."""
    can_broadcast = hints.fits.get(dimension.table)
    names_by_film = lookup_join(
        bridge_df,
        members,
        dimension.key,
        dimension.bridge_key,
        hot=hints.hot,
        fits=can_broadcast,
    ).groupBy("films_id")
    return films.join(
        names_by_film.agg(
            concat_distinct_names(F.col(dimension.member)).alias(dimension.table)
        ),
        "films_id",
        "left",
    )


def read_model(version: Edition) -> DataFrame:
    """Read a model written by `write_model` as one row per film, with every id resolved to its name."""
    films = version.read("films")
    for dimension in SCALAR_DIMENSIONS:
        members = version.read(dimension.table)
        hints = _read_join_hints(version, dimension)
        films = lookup_join(
            films,
            members,
            dimension.key,
            "films_id",
            "left",
            hints.hot,
            hints.fits.get(dimension.table),
        )
    for dimension in LIST_DIMENSIONS:
        bridge_df = version.read(dimension.bridge)
        members = version.read(dimension.table)
        films = with_dimension_names(
            films, dimension, bridge_df, members, _read_join_hints(version, dimension)
        )
    return films
