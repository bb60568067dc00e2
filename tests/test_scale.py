"""Tests for query plan properties that matter at scale: skew handling, broadcasting and pushdown."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from reelwright.operators import joins
from reelwright.operators import modelling as model
from reelwright.plans import (
    cleaning,
    clouds,
    dashboard,
    ingest,
    modelling,
    refresh,
    reports,
)
from reelwright.runtime import create_literal_df, scratch_table
from reelwright.sources.store import Edition, StoredSet
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    settings,
    collect_sorted_tuples,
)
from tests.test_against_sql import REFERENCE_SQL

NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(job):
        job(spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_FILE_BYTES", 0)
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        yield


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_spreads_hot_key_across_partitions(spark, nothing_is_small, how):
    skewed_df = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    )
    lookup_df = spark.range(0, 9000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = joins.lookup_join(skewed_df, lookup_df, "key", "id", how)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed_df.join(lookup_df, "key", how)
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_salted_join_spreads_hot_key_using_precomputed_counts(spark, nothing_is_small):
    skewed_df = spark.range(90_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    counts_df = (
        skewed_df.filter("key % 2 = 0").groupBy("key").agg(F.count("*").alias("n_rows"))
    )
    joined_df = joins.broadcast_or_salted_join(
        skewed_df, counts_df, "key", "id", "left"
    )
    assert joined_df.exceptAll(skewed_df.join(counts_df, "key", "left")).isEmpty()
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 0.2 * sum(
        partition_sizes
    )


@pytest.mark.parametrize(
    ("n_rows", "value", "fits"),
    [
        (0, "'short'", True),
        (1000, "IF(id % 2 = 0, array('short', NULL), NULL)", True),
        (300_000, "0", False),
        (1000, "repeat('long', 10000)", False),
        (1000, "array(named_struct('texts', map(1, repeat('long', 10000))))", False),
    ],
)
def test_small_files_are_broadcast_only_if_uncompressed_data_is_small(
    spark, capsys, n_rows, value, fits
):
    lookup_df = scratch_table(spark.range(n_rows).selectExpr("id", f"{value} AS value"))
    assert joins.is_small(lookup_df)
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        joins.lookup_join(spark.range(9), lookup_df, "id", "id").explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == fits


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, unmatched_df = joins.split_by_bloom_filter(
        spark.range(100_000), spark.range(0, 100_000, 10).selectExpr("int(id)"), "id"
    )
    assert unmatched_df.filter("id % 10 = 0").isEmpty()
    assert (
        candidates_df.count() + unmatched_df.count() == 100_000
        and candidates_df.count() < 10_100
    )


def test_large_model_build_skips_hot_key_sketches(
    spark, odd_dir, nothing_is_small, monkeypatch
):
    monkeypatch.delattr(joins, "_sketch_hot_keys")
    job = modelling.build_film_model
    assert_same_rows(
        collect_dicts(job(spark, odd_dir)), run_sql(odd_dir, REFERENCE_SQL[job])
    )


def test_large_refresh_plans_joins_without_redundant_scans(
    spark, odd_dir, out_dir, nothing_is_small, monkeypatch
):
    job = refresh.refresh_catalogue
    scratch_table_spy = Mock(wraps=scratch_table)
    is_small_spy = Mock(wraps=joins.is_small)
    with monkeypatch.context() as patch:
        patch.delattr(joins, "_sketch_hot_keys")
        patch.setattr(model, "scratch_table", scratch_table_spy)
        patch.setattr(joins, "is_small", is_small_spy)
        films_df = job(spark, odd_dir, out_dir)
    assert_same_rows(collect_dicts(films_df), run_sql(odd_dir, REFERENCE_SQL[job]))
    # Only the films with assigned IDs are materialized. Each dimension and the fact table get one size check.
    assert (scratch_table_spy.call_count, is_small_spy.call_count) == (
        1,
        len(model.DIMENSIONS) + 1,
    )

    version_without_hints = Edition(
        spark, StoredSet(spark, f"{out_dir}/model").current().folder
    )
    assert collect_sorted_tuples(
        model.read_model(version_without_hints).select(films_df.columns)
    ) == collect_sorted_tuples(films_df)


def test_hot_member_keys_are_derived_from_id_assignment_counts(spark, out_dir):
    rows = [
        ("R", "Ann", "Drama", "Ann,"),
        ("R", "Bo", None, ""),
        ("G", None, "War, War", None),
        ("R", None, "", "Cy"),
    ]
    films_df = create_literal_df(
        spark, rows, "mpaa string, director string, genres string, stars string"
    )
    members_df = model.assign_member_ids(films_df, model.DIMENSIONS, counted=True)
    version = Edition(spark, out_dir)
    assert collect_sorted_tuples(members_df.drop("mentions")) == collect_sorted_tuples(
        model.assign_member_ids(films_df, model.DIMENSIONS)
    )
    assert model._read_join_hints(version, model.STARS) == model.NO_HINTS

    hot_members = {"mpaa": (2, "R"), "genres": (3, "War"), "stars": (1, "")}
    hashes_df = create_literal_df(
        spark, hot_members.values(), "id bigint, name string"
    ).select(F.xxhash64("id"), F.xxhash64("name"))
    id_hashes, name_hashes = zip(*hashes_df.collect(), strict=True)
    assert sorted(model._find_hot_member_keys(members_df, version)()) == sorted(
        id_hashes + name_hashes
    )
    hot_keys_by_table = {
        dimension.table: model._read_join_hints(version, dimension).hot()
        for dimension in model.DIMENSIONS
    }
    assert hot_keys_by_table == {"director": []} | {
        table: [id_hash] for table, id_hash in zip(hot_members, id_hashes, strict=True)
    }


def test_lookup_join_on_empty_input_returns_no_rows(spark, nothing_is_small):
    assert (
        joins.lookup_join(
            spark.range(9).filter("id * id < 0"), spark.range(9), "id", "id"
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "job",
    [
        refresh.refresh_catalogue,
        cleaning.orphan_report,
        reports.star_popularity,
        clouds.director_word_cloud,
        clouds.plot_word_cloud_by_filter,
    ],
    ids=lambda job: job.__name__,
)
def test_results_match_reference_sql_with_broadcast_disabled(
    spark, odd_dir, nothing_is_small, job
):
    assert_same_rows(
        collect_dicts(job(spark, odd_dir)), run_sql(odd_dir, REFERENCE_SQL[job])
    )


def test_predicate_pushdown_and_column_pruning(plan_of):
    scope_plan = plan_of(ingest.crawl_scope_filter)
    assert (
        "EqualTo(title_type,feature)" in scope_plan and "plot_summary" not in scope_plan
    )
    assert "GreaterThanOrEqual(year,2016)" in plan_of(dashboard.star_year_filter)
