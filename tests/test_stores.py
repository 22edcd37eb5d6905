"""Tests for stores and scratch space. JDBC tests use Derby embedded in the Spark process."""

from __future__ import annotations

import re
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from chatbazaar.errors import ConcurrentPublishError
from chatbazaar.files import RunFolder
from chatbazaar.scratch import materialize, scratch_path, scratch_scope
from chatbazaar.session import overridden
from chatbazaar.stores import REMOVED, Append, FolderStore, Replace, Upsert, open_store
from chatbazaar.stores.jdbc import KEY_LENGTH_SETTING
from tests.support import create_df, collect_sorted_tuples

DDL = "name string, amount bigint"


@pytest.fixture(params=["folder", "database"])
def location(request, tmp_path):
    jdbc_url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    return jdbc_url if request.param == "database" else str(tmp_path / "store")


def test_replace_append_and_upsert(spark, location):
    first_df = create_df(spark, DDL, [("a", 1), ("b", 1)])
    second_df = create_df(spark, DDL, [("b", None), ("é", 2)])
    for batch_id, df in enumerate([first_df, second_df]):
        writes = [
            Replace("replaced", df),
            Append("grown", df),
            Upsert("keyed", df, ["name"]),
        ]
        open_store(spark, location).publish(writes, {"batch": batch_id})
    store = open_store(spark, location)
    assert store.tables() == ["grown", "keyed", "replaced"]
    assert collect_sorted_tuples(store.read("replaced")) == [("b", None), ("é", 2)]
    assert collect_sorted_tuples(store.read("grown")) == [
        ("a", 1),
        ("b", None),
        ("b", 1),
        ("é", 2),
    ]
    assert collect_sorted_tuples(store.read("keyed")) == [
        ("a", 1),
        ("b", None),
        ("é", 2),
    ]
    assert (store.mark("batch"), store.mark("other")) == (1, None)

    store.publish(
        [Upsert("keyed", first_df.withColumn(REMOVED, F.col("name") == "a"), ["name"])]
    )
    assert collect_sorted_tuples(store.read("keyed")) == [("b", 1), ("é", 2)]


def test_upsert_preserves_insert_only_columns(spark, location):
    store = open_store(spark, location)
    for rows in (
        [("a", 1, 1), ("b", 1, None)],
        [("a", 2, 2), ("b", 2, 2), ("c", 2, 2)],
    ):
        store.publish(
            [
                Upsert(
                    "keyed",
                    create_df(spark, f"{DDL}, born int", rows),
                    ["name"],
                    ["born"],
                )
            ]
        )
    assert collect_sorted_tuples(store.read("keyed")) == [
        ("a", 2, 1),
        ("b", 2, None),
        ("c", 2, 2),
    ]


def test_insert_only_columns_are_preserved_for_null_key_and_reset_after_delete(
    spark, store
):
    folder_store = FolderStore(spark, store)
    for rows in (
        [(None, 1, 1, False), ("a", 1, 1, False)],
        [("a", 2, 2, True)],
        [(None, 3, 3, False), ("a", 3, 3, False)],
    ):
        changes_df = create_df(spark, f"{DDL}, born int, {REMOVED} boolean", rows)
        folder_store.publish([Upsert("keyed", changes_df, ["name"], ["born"])])
    assert collect_sorted_tuples(folder_store.last_written("keyed")) == [
        (None, 3, 1),
        ("a", 3, 3),
    ]
    assert collect_sorted_tuples(folder_store.read("keyed")) == [
        (None, 3, 1),
        ("a", 3, 3),
    ]


@pytest.mark.alone
def test_jdbc_string_key_length_is_configurable(spark):
    store = open_store(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
    with overridden(spark, {KEY_LENGTH_SETTING: "3000"}):
        store.publish(
            [Upsert("keyed", create_df(spark, DDL, [("k" * 2_000, 1)]), ["name"])]
        )
    assert collect_sorted_tuples(store.read("keyed")) == [("k" * 2_000, 1)]


@pytest.mark.alone
def test_key_lookup_scan_does_not_grow_with_table_size(spark, tmp_path):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "100k",
        "spark.sql.adaptive.enabled": "false",
    }
    rows_scanned = []
    for size in (300_000, 3_000_000):
        store = FolderStore(spark, str(tmp_path / str(size)))
        store.publish([Upsert("records", spark.range(size, 0, -1, 1), ["id"])])
        batch_df = spark.range(size - 99, size + 100).union(spark.range(7, 8))
        with overridden(spark, settings):
            matched_df = store.read_keys("records", batch_df, ["id"])
            assert len(matched_df.collect()) == 101
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        rows_scanned.append(scan.longMetric("numOutputRows").value())
    assert 0 < rows_scanned[1] < 1.5 * rows_scanned[0]


def test_keys_differing_by_trailing_space_are_distinct(spark, location):
    store = open_store(spark, location)
    for rows in ([("text", 1), ("text ", 1)], [("text", 2)]):
        store.publish([Upsert("keyed", create_df(spark, DDL, rows), ["name"])])
    assert collect_sorted_tuples(store.read("keyed")) == [("text", 2), ("text ", 1)]


def test_failed_publish_leaves_tables_unchanged(spark, location):
    df = create_df(spark, DDL, [("a", 1)])
    open_store(spark, location).publish(
        [Replace("one", df), Replace("two", df)], {"batch": 1}
    )
    failing_df = spark.range(1).selectExpr(
        "'b' AS name", "CAST(raise_error('lost') AS bigint) AS amount"
    )
    writes = [Replace("one", df.limit(0)), Append("two", failing_df)]
    with pytest.raises(Exception, match="lost"):
        open_store(spark, location).publish(writes, {"batch": 2})
    store = open_store(spark, location)
    assert [collect_sorted_tuples(store.read(name)) for name in store.tables()] == [
        [("a", 1)],
        [("a", 1)],
    ]
    assert store.mark("batch") == 1


def test_jdbc_read_is_partitioned_by_integer_key(spark):
    store = open_store(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
    store.publish([Replace("numbers", spark.range(1_000))])
    df = store.read("numbers")
    assert df.select(F.spark_partition_id()).distinct().count() == 8
    assert collect_sorted_tuples(df) == collect_sorted_tuples(spark.range(1_000))


def test_jdbc_table_rejects_duplicate_keys(spark):
    store = open_store(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
    df = create_df(spark, DDL, [("a", 1)])
    store.publish([Replace("keyed", df, ["amount"])])
    with pytest.raises(Exception, match="duplicate key"):
        store.publish([Append("keyed", df)])
    assert collect_sorted_tuples(store.read("keyed")) == [("a", 1)]


def test_compaction_preserves_table_contents(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(FolderStore, "MAX_FOLDERS", 2)
    store = FolderStore(spark, str(tmp_path))
    expected = {}
    for amount, name in enumerate(["a", None, "a", "b", None, "c", "b"]):
        store.publish(
            [Upsert("keyed", create_df(spark, DDL, [(name, amount)]), ["name"])]
        )
        expected[name] = amount
        stored_rows = collect_sorted_tuples(store.read("keyed"))
        assert (dict(stored_rows), len(stored_rows)) == (expected, len(expected))
        filtered_df = store.read_some("keyed", lambda df: df.filter("name = 'a'"))
        assert collect_sorted_tuples(filtered_df) == [("a", expected["a"])]
        assert collect_sorted_tuples(store.last_written("keyed")) == [(name, amount)]
    assert FolderStore(spark, str(tmp_path)).version == 7
    active_folders = {
        str(Path(file.removeprefix("file://")).parent)
        for file in store.read("keyed").inputFiles()
    }
    assert store.unused_folders() and not active_folders & set(store.unused_folders())


def test_small_writes_are_compacted_without_rewriting_large_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(FolderStore, "MAX_FOLDERS", 3)
    store = FolderStore(spark, str(tmp_path))
    size = 50_000

    def get_folders(table):
        return {Path(file).parent for file in store.read(table).inputFiles()}

    store.publish([Replace(table, spark.range(size)) for table in ("grown", "shrunk")])
    base_folders_by_table = {table: get_folders(table) for table in store.tables()}
    for key in range(7):
        key_df = create_df(spark, "id bigint", [(key,)])
        delete_op = Upsert("shrunk", key_df.withColumn(REMOVED, F.lit(True)), ["id"])
        store.publish(
            [Append("grown", key_df.selectExpr(f"id + {size} AS id")), delete_op]
        )
    assert collect_sorted_tuples(store.read("grown")) == collect_sorted_tuples(
        spark.range(size + 7)
    )
    assert collect_sorted_tuples(store.read("shrunk")) == collect_sorted_tuples(
        spark.range(7, size)
    )
    for table, base_folders in base_folders_by_table.items():
        assert base_folders < get_folders(table) and len(get_folders(table)) <= 4


def test_stale_writer_raises_concurrent_publish_error(spark, tmp_path):
    first_writer, stale_writer = (FolderStore(spark, str(tmp_path)) for _ in range(2))
    first_writer.publish([Replace("numbers", spark.range(1))])
    with pytest.raises(ConcurrentPublishError):
        stale_writer.publish([Replace("numbers", spark.range(2))])
    assert FolderStore(spark, str(tmp_path)).read("numbers").count() == 1


def test_store_raises_for_schema_mismatch_or_missing_table(spark, tmp_path):
    store = FolderStore(spark, str(tmp_path))
    store.publish([Append("numbers", spark.range(1))])
    with pytest.raises(ValueError, match="has columns"):
        store.publish([Append("numbers", create_df(spark, "id string", [("x",)]))])
    with pytest.raises(LookupError):
        store.read("letters")


def test_run_folder_rejects_unowned_directory_and_invalid_names(spark, tmp_path):
    (tmp_path / "run-7" / "lines").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        RunFolder(spark, str(tmp_path), "7")
    for run_id in ("", "..", "a/b"):
        with pytest.raises(ValueError, match="run id"):
            RunFolder(spark, str(tmp_path), run_id)
    with pytest.raises(ValueError, match="stage"):
        RunFolder(spark, str(tmp_path), "8").clear_stage("..")


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    assert scratch_path(spark, "table").startswith(checkpoint_dir or "file:")


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file, *_ = materialize(spark.range(3)).inputFiles()
    assert not Path(scoped_file.removeprefix("file://")).exists()
    assert outer_df.count() == 3


def test_unchanged_rows_in_large_table_are_not_shuffled(
    spark, cluster_like, tmp_path, capsys
):
    store = FolderStore(spark, str(tmp_path))
    ddl = f"id bigint, n bigint, {REMOVED} boolean"
    store.publish(
        [Replace("t", spark.range(50_000).selectExpr("nullif(id, 0) id", "id n"))]
    )
    changes = [
        (None, -1, False),
        (1, None, True),
        (2, -2, False),
        (50_000, 50_000, False),
    ]
    store.publish([Upsert("t", create_df(spark, ddl, changes), ["id"])])
    df = store.read("t")
    expected = [(None, -1), (2, -2), *((n, n) for n in range(3, 50_001))]
    assert sorted(df.collect(), key=lambda row: row.id or 0) == expected
    df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert max(map(float, shuffle_row_counts)) < 5_000
