import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reelwright.operators import modelling as model
from reelwright.operators.ranking import (
    with_global_row_number,
    allocate_id_ranges,
    top_k,
)
from reelwright.plans import modelling, modelling_sql, refresh, refresh_sql
from reelwright.plans.inputs import read_cleaned_films
from reelwright.sources.store import StoredSet, StoredTable
from tests import odd_catalogue
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    settings,
    collect_sorted_tuples,
    write_tables,
)


def assert_contiguous_ids(ids):
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_top_k_applies_offset_and_ranks_per_group(spark):
    df = spark.range(7).selectExpr("id", "id < 5 AS low")
    assert collect_sorted_tuples(top_k(df, 2, [F.desc("id")], ["low"], skip=1)) == [
        (2, True, 2),
        (3, True, 1),
        (5, False, 1),
    ]
    assert collect_sorted_tuples(top_k(df, 2, [F.desc("id")], skip=1).drop("low")) == [
        (4, 2),
        (5, 1),
    ]


def test_global_row_number_is_contiguous_across_range_partitions(spark):
    df = spark.range(0, 3000, 1, 5).selectExpr("id", "string(id DIV 1100) AS label")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            with_global_row_number(df, "n", [F.desc("id")], after=10)
            .filter("n = 3010 - id")
            .count()
            == 3000
        )
        assert (
            with_global_row_number(df, "n", ["id"], within="label")
            .filter("n = id % 1100 + 1")
            .count()
            == 3000
        )


def test_id_ranges_are_contiguous_and_independent_of_partitioning(spark):
    def allocate(num_partitions):
        range_sizes = {"one": F.lit(1), "several": F.col("id") % 4}
        return collect_sorted_tuples(
            allocate_id_ranges(
                spark.range(0, 500, 1, num_partitions), ["id"], range_sizes
            )
        )

    rows = allocate(7)
    assert_contiguous_ids([single_id for _, single_id, _ in rows])
    assert_contiguous_ids(
        [start_id + offset for key, _, start_id in rows for offset in range(key % 4)]
    )
    assert rows == allocate(1)


def test_fact_table(spark, data_dir):
    facts = collect_dicts(modelling.film_fact_table(spark, data_dir))
    assert_contiguous_ids([fact.pop("films_id") for fact in facts])
    assert_same_rows(facts, run_sql(data_dir, modelling_sql.FILM_FACTS))


@pytest.mark.parametrize(
    ("job", "sql", "link_id"),
    [
        (modelling.genre_bridge, modelling_sql.GENRE_LINKS, "films_genres_id"),
        (modelling.star_bridge, modelling_sql.STAR_LINKS, "films_stars_id"),
    ],
    ids=["genres", "stars"],
)
def test_bridge_tables(spark, data_dir, job, sql, link_id):
    bridge_rows = collect_dicts(job(spark, data_dir))
    assert_contiguous_ids([row.pop(link_id) for row in bridge_rows])
    films = {(row.pop("films_id"), row["title"]) for row in bridge_rows}
    assert_contiguous_ids([films_id for films_id, _ in films])
    assert len({title for _, title in films}) == len(films)
    assert_same_rows(bridge_rows, run_sql(data_dir, sql))


def test_genre_flags_align_with_stored_genres(spark, odd_dir, out_dir):
    flags = dict(modelling.genre_flags(spark, odd_dir, out_dir).collect())
    genre_names = [
        name
        for _, name in collect_sorted_tuples(
            StoredTable(spark, f"{out_dir}/genres").read()
        )
    ]
    (film,) = (
        film for film in odd_catalogue.MOVIES if film["genres"] == "Drama, War,Drama"
    )
    assert [
        name
        for name, flag in zip(genre_names, flags[film["movie_id"]], strict=True)
        if flag
    ] == ["Drama", "War"]


def test_model_failing_integrity_check_is_not_published(
    spark, odd_dir, out_dir, monkeypatch
):
    target = StoredSet(spark, out_dir)
    films_df = read_cleaned_films(spark, odd_dir)
    valid_snapshot = model.write_model(films_df, ["movie_id"], target)
    original_with_keys = model.with_keys
    monkeypatch.setattr(
        model,
        "with_keys",
        lambda *args: original_with_keys(*args).withColumn(
            "mpaa_id", F.col("mpaa_id") + 1
        ),
    )
    with pytest.raises(model.ModelIntegrityError, match="films"):
        model.write_model(films_df, ["movie_id"], target)
    assert target.current().folder.endswith(valid_snapshot.folder)


def test_refresh_resumes_after_interruption_and_reruns_on_new_records(
    spark, odd_dir, out_dir, tmp_path, monkeypatch
):
    def list_committed_versions():
        return {
            str(marker.parent.relative_to(out_dir))
            for marker in Path(out_dir).glob("*/*/_COMMIT.json")
        }

    def interrupt(*_):
        raise InterruptedError

    data_dir = shutil.copytree(odd_dir, str(tmp_path / "data"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(model, "measure_integrity", interrupt)
        refresh.refresh_catalogue(spark, data_dir, out_dir)
    versions_before = list_committed_versions()
    assert {path.split("/")[0] for path in versions_before} == {
        "staging",
        "null_profile",
        "whitespace_audit",
        "cleaned",
    }

    resumed_rows = collect_dicts(refresh.refresh_catalogue(spark, data_dir, out_dir))
    assert [
        path.split("/")[0] for path in list_committed_versions() - versions_before
    ] == ["model"]
    assert_same_rows(resumed_rows, run_sql(data_dir, refresh_sql.REFRESHED_CATALOGUE))

    write_tables(
        data_dir,
        scraped_records=[
            {**odd_catalogue.TABLES["scraped_records"][0], "title": "Latest"}
        ],
    )
    titles = [
        row.title
        for row in refresh.refresh_catalogue(spark, data_dir, out_dir).collect()
    ]
    assert sorted(titles) == sorted(
        [film["title"] for film in resumed_rows] + ["Latest"]
    )


def test_append_to_film_model_is_idempotent_after_interruption(
    spark, data_dir, out_dir, monkeypatch
):
    original_append = StoredTable.append

    def fail_on_star_bridge(table, *args):
        if table.path.endswith("films_stars"):
            raise InterruptedError("stopped by the test")
        return original_append(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "append", fail_on_star_bridge)
        modelling.append_to_film_model(spark, data_dir, out_dir)
    resumed_df = modelling.append_to_film_model(spark, data_dir, out_dir)
    assert_same_rows(
        collect_dicts(resumed_df.drop("films_id")),
        run_sql(data_dir, modelling_sql.EXTENDED_FILMS),
    )
    assert resumed_df.select("films_id").distinct().count() == resumed_df.count()
    assert_same_rows(
        collect_dicts(modelling.append_to_film_model(spark, data_dir, out_dir)),
        collect_dicts(resumed_df),
    )


def test_find_id_offset_uses_free_range_when_max_bigint_is_taken(spark):
    ids_df = spark.sql(
        f"VALUES (5), ({2**63 - 1}), ({2**63 - 2**40 - 7}), (NULL) AS t(id)"
    )
    assert model.find_id_offset("id", ids_df) == 2**63 - 3 * 2**40 - 1
