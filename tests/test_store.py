from pathlib import Path
from types import SimpleNamespace

import pytest

from reelwright import runtime
from reelwright.sources.store import StoredSet, StoredTable
from reelwright.sources.tables import fingerprint_input_files
from tests.helpers import make_failing_df, collect_sorted_tuples, write_tables


def test_replace_and_append(spark, out_dir):
    table = StoredTable(spark, out_dir)
    assert not table.exists()
    table.create_if_absent(spark.range(2))
    table.create_if_absent(spark.range(9))
    table.append(spark.range(5, 6))
    assert collect_sorted_tuples(table.read()) == [(0,), (1,), (5,)]
    table.replace(table.read().filter("id > 0"))
    assert collect_sorted_tuples(table.read()) == [(1,), (5,)]
    assert [Path(folder).name for folder in table.superseded()] == [
        "00000001-full",
        "00000002-part",
    ]


def test_reading_missing_table_raises(spark, out_dir):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, out_dir).read()


@pytest.mark.parametrize("write", [StoredTable.replace, StoredTable.append])
def test_failed_write_preserves_previous_version(spark, out_dir, write):
    table = StoredTable(spark, out_dir)
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped by the test"):
        write(table, make_failing_df(spark.range(3)))
    assert collect_sorted_tuples(table.read()) == [(0,), (1,)]
    table.append(spark.range(2, 3))
    assert table.read().count() == 3


def test_append_is_idempotent_per_label(spark, out_dir):
    table = StoredTable(spark, out_dir)
    table.append(spark.range(1), "batch-1")
    table.append(spark.range(1, 2), "batch-2")
    assert collect_sorted_tuples(table.append(spark.range(7, 9), "batch-1")) == [(0,)]
    assert collect_sorted_tuples(table.read()) == [(0,), (1,)]


def test_append_merges_schema_but_rejects_type_changes(spark, out_dir):
    table = StoredTable(spark, out_dir)
    table.replace(spark.sql("SELECT 1 AS a, 'x' AS b"))
    table.append(spark.sql("SELECT 'y' AS b, 3 AS c"))
    assert collect_sorted_tuples(table.read()) == [(1, "x", None), (None, "y", 3)]
    with pytest.raises(TypeError):
        table.append(spark.sql("SELECT 'text' AS a"))


def test_table_set_is_replaced_atomically(spark, out_dir):
    table_set = StoredSet(spark, out_dir)
    with table_set.replacing() as version:
        version.write({"left": spark.range(1), "right": spark.range(1)})
        version.properties["size"] = 1
    with pytest.raises(
        Exception, match="stopped by the test"
    ), table_set.replacing() as version:
        version.write(
            {"left": spark.range(5), "right": make_failing_df(spark.range(5))}
        )
    assert table_set.current().read("left").count() == 1
    assert table_set.current().properties == {"size": 1}


def test_fingerprint_changes_only_when_input_files_change(spark, tmp_path):
    def scan():
        return spark.read.parquet(str(tmp_path), recursiveFileLookup=True)

    nested_dir = tmp_path / "day 1"
    nested_dir.mkdir()
    write_tables(nested_dir, movies=[{"movie_id": 1}])
    initial_df = scan()
    fingerprints = [fingerprint_input_files(initial_df)]
    write_tables(nested_dir, films=[])
    assert fingerprint_input_files(initial_df) == fingerprints[0]
    fingerprints.append(fingerprint_input_files(scan()))
    write_tables(nested_dir, movies=[{"movie_id": 1}, {"movie_id": 2}])
    assert len({*fingerprints, fingerprint_input_files(scan())}) == 3


def test_default_output_dir_is_unique_and_under_shared_root(spark):
    first_dir = runtime.resolve_output_dir(spark)
    second_dir = runtime.resolve_output_dir(spark)
    assert first_dir != second_dir and first_dir.startswith(runtime.shared_root(spark))


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_root(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert runtime.shared_root(cluster_session) == "hdfs:///shared"


def test_dataframe_over_row_limit_is_not_collected_or_broadcast(spark, monkeypatch):
    assert runtime.collect_if_small(spark.range(4), 3) is None
    assert runtime.collect_if_small(spark.range(3), 3).num_rows == 3
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 3)
    assert collect_sorted_tuples(
        runtime.broadcast_if_small(spark.range(9))
    ) == collect_sorted_tuples(spark.range(9))
